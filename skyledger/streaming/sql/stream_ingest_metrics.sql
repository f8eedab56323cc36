-- uses: decoded_messages
SELECT
    date_trunc('hour', appended_at) AS arrival_hour,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT location_id) AS locations,
    count(*) FILTER (location_id IS NULL OR date_local IS NULL) AS unusable,
    count(*) FILTER (date_utc < appended_at - INTERVAL 24 HOUR) AS backfilled
FROM decoded_messages JOIN topic_messages USING (msg_offset, appended_at)
GROUP BY ALL
