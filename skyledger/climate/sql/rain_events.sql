-- uses: hourly_values
WITH wet AS (
    SELECT *, lag(local_hour) OVER (PARTITION BY location_id ORDER BY local_hour) AS previous
    FROM hourly_values
    WHERE mm > 0
), labelled AS (
    SELECT
        *,
        count(*) FILTER (local_hour > previous + INTERVAL 6 HOUR)
            OVER (PARTITION BY location_id ORDER BY local_hour) AS event
    FROM wet
)
SELECT
    location_id,
    min(local_hour) AS first_hour,
    max(local_hour) AS last_hour,
    count(*) AS wet_hours,
    sum(mm) AS total_mm,
    max(mm) AS peak_mm,
    first(local_hour ORDER BY mm DESC, local_hour) AS peak_hour
FROM labelled
GROUP BY location_id, event
