-- One row per location and local hour with any reading: each measure's greatest usable value.
SELECT
    location_id,
    date_trunc('hour', date_local) AS local_hour,
    date_local::DATE AS local_day,
    date_trunc('month', date_local)::DATE AS local_month,
    max(temperature_2m) FILTER (isfinite(temperature_2m) AND temperature_2m BETWEEN -90 AND 60) AS temperature,
    max(temperature_2m) FILTER (isfinite(temperature_2m)) AS any_temperature,
    max(relative_humidity_2m)
        FILTER (isfinite(relative_humidity_2m) AND relative_humidity_2m BETWEEN 0 AND 100) AS humidity,
    max(relative_humidity_2m) FILTER (isfinite(relative_humidity_2m)) AS any_humidity,
    max(apparent_temperature) FILTER (isfinite(apparent_temperature)) AS apparent,
    max(precipitation) FILTER (isfinite(precipitation)) AS mm,
    max(wind_speed_10m) FILTER (isfinite(wind_speed_10m)) AS wind,
    max(wind_speed_100m) FILTER (isfinite(wind_speed_100m)) AS wind_aloft,
    max(sunshine_duration) FILTER (isfinite(sunshine_duration) AND sunshine_duration BETWEEN 0 AND 3600) AS sunshine,
    max(sunshine_duration) FILTER (isfinite(sunshine_duration)) AS any_sunshine,
    max(weather_code) AS weather_code,
    max(is_day) AS is_day
FROM weather_data
WHERE location_id IS NOT NULL AND date_local IS NOT NULL
GROUP BY ALL
