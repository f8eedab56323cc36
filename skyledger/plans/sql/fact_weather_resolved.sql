-- uses: hourly_values, dedup_rows
WITH days AS (
    SELECT location_id, local_day, max(temperature) AS high, min(temperature) AS low, sum(mm) AS mm
    FROM hourly_values
    GROUP BY ALL
), versions AS (
    SELECT
        location_id,
        date_local::DATE AS local_day,
        sum(precipitation) FILTER (isfinite(precipitation)) AS all_mm,
        first(city ORDER BY date_local DESC, city) FILTER (city <> '') AS city
    FROM dedup_rows
    GROUP BY ALL
)
SELECT
    location_id,
    local_day,
    last_value(city IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY local_day) AS city,
    round(high::DECIMAL(18, 9), 2)::DOUBLE AS max_temperature,
    round(low::DECIMAL(18, 9), 2)::DOUBLE AS min_temperature,
    round(mm::DECIMAL(18, 9), 2)::DOUBLE AS precipitation_mm,
    round((all_mm - mm)::DECIMAL(18, 9), 2)::DOUBLE AS overcount_mm
FROM days JOIN versions USING (location_id, local_day)
