-- uses: hourly_values
WITH present AS (
    UNPIVOT (
        SELECT location_id, local_hour, any_temperature AS temperature_2m, wind AS wind_speed_10m FROM hourly_values
    )
    ON temperature_2m, wind_speed_10m INTO NAME measure VALUE reading
), labelled AS (
    SELECT
        *,
        local_hour - to_hours(row_number() OVER (PARTITION BY location_id, measure, reading ORDER BY local_hour)) AS run
    FROM present
)
SELECT location_id, measure, min(local_hour) AS first_hour, max(local_hour) AS last_hour, count(*) AS run_hours, reading
FROM labelled
GROUP BY location_id, measure, reading, run
HAVING run_hours >= 6
