-- uses: daily_extremes
WITH entries AS (
    SELECT local_day, location_id, 'warmest' AS category, high AS reading, high AS merit FROM daily_extremes
    UNION ALL
    SELECT local_day, location_id, 'coldest', low, -low FROM daily_extremes
    UNION ALL
    SELECT local_day, location_id, 'wettest', rounded_total, rounded_total FROM daily_extremes WHERE rounded_total > 0
    UNION ALL
    SELECT local_day, location_id, 'windiest', wind, wind FROM daily_extremes
)
SELECT
    local_day,
    category,
    (row_number() OVER (PARTITION BY local_day, category ORDER BY merit DESC, location_id))::INT AS rank_no,
    location_id,
    reading
FROM entries
WHERE reading IS NOT NULL
QUALIFY rank_no <= 10
