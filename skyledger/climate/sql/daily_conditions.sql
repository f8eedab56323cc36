-- uses: hourly_values
WITH votes AS (
    SELECT location_id, local_day, family, count(*) AS hours
    FROM hourly_values JOIN weather_codes USING (weather_code)
    GROUP BY ALL
), winners AS (
    SELECT location_id, local_day, first(family ORDER BY hours DESC, family) AS main_family FROM votes GROUP BY ALL
)
SELECT
    location_id,
    local_day,
    count(*)::INT AS hours_present,
    (count(*) FILTER (is_day = 1))::INT AS daylight_hours,
    (count(*) FILTER (mm > 0))::INT AS wet_hours,
    avg(any_humidity) AS mean_humidity,
    sum(any_sunshine) / 3600 AS sunshine_hours,
    max(wind) AS max_wind,
    main_family
FROM hourly_values LEFT JOIN winners USING (location_id, local_day)
GROUP BY location_id, local_day, main_family
