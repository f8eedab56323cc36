-- uses: judged_records, unpacked_messages
WITH accepted AS (
    SELECT post_id, received_at, TRY_CAST(texts[14] AS DECIMAL(38, 18)) AS location_id, texts[21] AS date_local
    FROM posted_records JOIN judged_records ON source = 'post' AND id = post_id
    WHERE errors = ''
)
SELECT
    post_id,
    count(msg_offset) AS matches,
    min(msg_offset) AS msg_offset,
    date_diff('microsecond', received_at, arg_min(appended_at, msg_offset)) / 1e6 AS delay_seconds
FROM accepted
LEFT JOIN unpacked_messages AS sent
    ON sent.location_id = accepted.location_id
    AND sent.date_local = accepted.date_local
    AND appended_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
GROUP BY post_id, received_at
