-- uses: hourly_values
WITH present AS (
    SELECT
        location_id,
        local_hour,
        temperature,
        lead(temperature) OVER in_order AS next_temperature,
        date_diff('hour', local_hour, lead(local_hour) OVER in_order) AS span
    FROM hourly_values
    WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY location_id ORDER BY local_hour)
)
SELECT location_id, local_hour, temperature, false AS filled FROM present
UNION ALL
SELECT location_id, local_hour + to_hours(step), (temperature * (span - step) + next_temperature * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM present WHERE span <= 7)
