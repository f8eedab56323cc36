-- uses: dedup_rows
WITH checked AS (
    SELECT location_id, date_local, unnest([
        ['not_finite' FOR measure IN measures IF NOT isfinite(measure)][1],
        IF(isfinite(temperature_2m) AND temperature_2m NOT BETWEEN -90 AND 60, 'temperature', NULL),
        IF(isfinite(relative_humidity_2m) AND relative_humidity_2m NOT BETWEEN 0 AND 100, 'humidity', NULL),
        IF(isfinite(dew_point_2m) AND isfinite(temperature_2m) AND dew_point_2m > temperature_2m, 'dew_point', NULL),
        IF(isfinite(precipitation) AND precipitation < 0, 'precipitation', NULL),
        ['wind_speed' FOR speed IN [wind_speed_10m, wind_speed_100m] IF isfinite(speed) AND speed < 0][1],
        [
            'wind_direction' FOR degrees IN [wind_direction_10m, wind_direction_100m]
            IF isfinite(degrees) AND degrees NOT BETWEEN 0 AND 360
        ][1],
        IF(is_day NOT IN (0, 1), 'is_day', NULL),
        IF(isfinite(sunshine_duration) AND sunshine_duration NOT BETWEEN 0 AND 3600, 'sunshine', NULL),
        IF(weather_code NOT IN (SELECT weather_code FROM weather_codes), 'code', NULL)
    ]) AS rule_name
    FROM (SELECT *, list_value(*COLUMNS('_2m$|^wind_|^apparent|^precip|^sunshine')) AS measures FROM dedup_rows)
)
SELECT *, count(*) AS bad_rows FROM checked WHERE rule_name IS NOT NULL GROUP BY ALL
