-- uses: decoded_messages
WITH sent AS (
    SELECT msg_offset, msg_key, struct_pack(*COLUMNS(* EXCLUDE (msg_offset, appended_at))) AS whole
    FROM decoded_messages
), landed AS (
    SELECT whole, count(*) AS copies FROM (SELECT struct_pack(*COLUMNS(*)) AS whole FROM weather_data) GROUP BY whole
)
SELECT
    msg_offset,
    msg_key,
    CASE
        WHEN copies > 0 THEN 'landed'
        WHEN msg_key IN (SELECT msg_key FROM weather_data) THEN 'differs'
        ELSE 'missing'
    END AS status,
    coalesce(copies, 0) AS landed_copies
FROM sent LEFT JOIN landed ON sent.whole IS NOT DISTINCT FROM landed.whole
