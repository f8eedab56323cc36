-- uses: decoded_messages
WITH windy AS (
    SELECT
        location_id,
        date_local,
        max(wind_speed_10m) AS speed,
        lag(date_local) OVER (PARTITION BY location_id ORDER BY date_local) AS previous
    FROM decoded_messages
    WHERE location_id IS NOT NULL AND date_local IS NOT NULL AND isfinite(wind_speed_10m) AND wind_speed_10m >= 30
    GROUP BY location_id, date_local
), labelled AS (
    SELECT
        *,
        count(*) FILTER (date_local > previous + INTERVAL 3 HOUR)
            OVER (PARTITION BY location_id ORDER BY date_local) AS episode
    FROM windy
)
SELECT
    location_id,
    min(date_local) AS first_time,
    max(date_local) AS last_time,
    count(*) AS readings,
    max(speed) AS peak_speed
FROM labelled
GROUP BY location_id, episode
