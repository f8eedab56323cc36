-- uses: hourly_values
SELECT
    location_id,
    IF(hour(local_hour) >= 18, local_day, local_day - 1) AS night_of,
    count(*)::INT AS hours_present,
    (count(*) FILTER (temperature < 0))::INT AS frost_hours,
    min(local_hour) FILTER (temperature < 0) AS first_frost,
    min(temperature) AS lowest,
    -sum(least(temperature, 0)) AS degree_hours
FROM hourly_values
WHERE temperature IS NOT NULL AND (hour(local_hour) >= 18 OR hour(local_hour) <= 8)
GROUP BY ALL
HAVING frost_hours > 0
