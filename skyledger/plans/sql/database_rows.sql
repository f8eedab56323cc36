-- The rows of `appended`, which the statement that uses this one names, as a database stores them.
SELECT * REPLACE (
    IF(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m,
    IF(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS relative_humidity_2m,
    IF(isfinite(dew_point_2m), dew_point_2m, NULL) AS dew_point_2m,
    IF(isfinite(apparent_temperature), apparent_temperature, NULL) AS apparent_temperature,
    IF(isfinite(precipitation), precipitation, NULL) AS precipitation,
    IF(isfinite(wind_speed_10m), wind_speed_10m, NULL) AS wind_speed_10m,
    IF(isfinite(wind_speed_100m), wind_speed_100m, NULL) AS wind_speed_100m,
    IF(isfinite(wind_direction_10m), wind_direction_10m, NULL) AS wind_direction_10m,
    IF(isfinite(wind_direction_100m), wind_direction_100m, NULL) AS wind_direction_100m,
    IF(isfinite(sunshine_duration), sunshine_duration, NULL) AS sunshine_duration,
    IF(isfinite(latitude), latitude, NULL) AS latitude,
    IF(isfinite(longitude), longitude, NULL) AS longitude,
    IF(isfinite(elevation), elevation, NULL) AS elevation
)
FROM appended
