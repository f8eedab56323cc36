-- The location-days with a plausible temperature in all 24 hours.
-- uses: hourly_values
SELECT
    location_id,
    local_day,
    list(temperature ORDER BY local_hour) AS curve,
    max(temperature) AS high,
    avg(temperature) AS mean
FROM hourly_values
GROUP BY ALL
HAVING count(temperature) = 24
