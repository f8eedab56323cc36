-- uses: hourly_values
WITH cities AS (
    SELECT location_id, first(city ORDER BY date_local DESC, city) AS city
    FROM weather_data
    WHERE city <> '' AND date_local IS NOT NULL
    GROUP BY location_id
), pooled AS (
    SELECT
        local_month,
        city,
        count(DISTINCT location_id) AS locations,
        count(*) AS rated_hours,
        count(*) FILTER (mm = 0 AND any_sunshine >= 1800) AS fine_hours,
        fine_hours / rated_hours AS fine_share
    FROM hourly_values JOIN cities USING (location_id)
    WHERE is_day = 1 AND mm IS NOT NULL AND any_sunshine IS NOT NULL
    GROUP BY local_month, city
)
SELECT *, rank() OVER (PARTITION BY local_month ORDER BY fine_share DESC) AS rank_no FROM pooled
