-- uses: decoded_messages
WITH timed AS (
    SELECT location_id, date_sub('second', date_utc, max(date_utc) OVER (ORDER BY msg_offset)) AS late
    FROM decoded_messages
    WHERE date_utc IS NOT NULL
)
SELECT
    location_id,
    count(*) AS messages,
    count(*) FILTER (late > 3600) AS late_over_hour,
    count(*) FILTER (late > 86400) AS late_over_day,
    count(*) FILTER (late > 604800) AS late_over_week,
    max(late) AS max_late_seconds
FROM timed
GROUP BY location_id
