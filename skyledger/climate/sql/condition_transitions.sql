-- uses: hourly_values
WITH hours AS (
    SELECT location_id, local_hour, family FROM hourly_values JOIN weather_codes USING (weather_code)
), counted AS (
    SELECT a.location_id, a.family AS from_family, b.family AS to_family, count(*) AS transitions
    FROM hours AS a JOIN hours AS b ON b.location_id = a.location_id AND b.local_hour = a.local_hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY location_id, from_family) AS probability FROM counted
