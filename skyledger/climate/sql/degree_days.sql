-- uses: daily_extremes
WITH days AS (
    SELECT
        location_id,
        local_day,
        (high + low) / 2 AS mid_temperature,
        greatest(mid_temperature - 5, 0) AS growing,
        greatest(18 - mid_temperature, 0) AS heating
    FROM daily_extremes
    WHERE high IS NOT NULL
)
SELECT *, sum(growing) OVER in_year AS growing_to_date, sum(heating) OVER in_year AS heating_to_date
FROM days
WINDOW in_year AS (PARTITION BY location_id, year(local_day) ORDER BY local_day)
