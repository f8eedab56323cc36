-- uses: hourly_values
SELECT
    location_id,
    local_hour + INTERVAL 1 HOUR AS first_missing,
    next_hour - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', local_hour, next_hour) - 1 AS missing_hours
FROM (SELECT *, lead(local_hour) OVER (PARTITION BY location_id ORDER BY local_hour) AS next_hour FROM hourly_values)
WHERE missing_hours > 0
