-- The 21 wire fields in order, with their types.
SELECT
    position,
    name,
    CASE
        WHEN name IN ('date_UTC', 'city', 'timezone', 'date') THEN 'text'
        WHEN name IN ('weather_code', 'is_day', 'UtcOffsetSeconds') THEN 'int'
        WHEN name = 'location_id' THEN 'bigint'
        ELSE 'double'
    END AS declared
FROM unnest([
    'date_UTC', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'apparent_temperature', 'precipitation',
    'weather_code', 'wind_speed_10m', 'wind_speed_100m', 'wind_direction_10m', 'wind_direction_100m', 'is_day',
    'sunshine_duration', 'location_id', 'latitude', 'longitude', 'elevation', 'city', 'timezone', 'UtcOffsetSeconds',
    'date'
]) WITH ORDINALITY AS fields(name, position)
