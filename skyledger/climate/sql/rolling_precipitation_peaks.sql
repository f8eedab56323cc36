-- uses: hourly_values
WITH periods AS (
    SELECT
        location_id,
        duration_hours,
        round(sum(mm::DECIMAL(18, 9)) OVER period, 2)::DOUBLE AS peak_mm,
        local_hour AS last_hour,
        (count(*) OVER period)::INT AS hours_present
    FROM (SELECT *, unnest([1, 3, 6, 24, 72]) AS duration_hours FROM hourly_values WHERE mm IS NOT NULL)
    WINDOW period AS (
        PARTITION BY location_id, duration_hours ORDER BY local_hour RANGE to_hours(duration_hours - 1) PRECEDING
    )
)
SELECT *
FROM periods
QUALIFY row_number() OVER (PARTITION BY location_id, duration_hours ORDER BY peak_mm DESC, last_hour) = 1
