-- uses: hourly_values
WITH suitable AS (
    SELECT *, local_hour - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY local_hour)) AS run
    FROM hourly_values
    WHERE is_day = 1 AND mm = 0 AND wind < 20 AND apparent BETWEEN 5 AND 30
)
SELECT
    location_id,
    min(local_hour) AS first_hour,
    max(local_hour) AS last_hour,
    count(*)::INT AS run_hours,
    avg(apparent) AS mean_apparent,
    max(wind) AS max_wind
FROM suitable
GROUP BY location_id, run
HAVING run_hours >= 4
