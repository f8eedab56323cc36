-- uses: decoded_messages
WITH hours AS (
    SELECT location_id, date_trunc('hour', date_local) AS local_hour, arg_max(precipitation, msg_offset) AS mm
    FROM decoded_messages
    WHERE location_id IS NOT NULL AND date_local IS NOT NULL AND isfinite(precipitation)
    GROUP BY ALL
)
SELECT location_id, period_start, round(sum(mm)::DECIMAL(18, 9), 2)::DOUBLE AS total_mm, count(*)::INT AS hours_present
FROM (SELECT *, local_hour - to_hours(unnest(range(6))) AS period_start FROM hours)
GROUP BY ALL
HAVING total_mm >= 5
