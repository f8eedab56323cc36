-- Every message with its 21 fields, the times still as text.
-- uses: message_fields
WITH fields AS (
    SELECT
        msg_offset,
        map(list(name), list(text)) AS texts,
        map(list(name), list(IF(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(text AS DOUBLE), NULL))) AS numbers,
        map(list(name), list(IF(kind IN ('BIGINT', 'UBIGINT'), TRY_CAST(text AS BIGINT), NULL))) AS integers
    FROM message_fields
    GROUP BY msg_offset
)
SELECT
    msg_offset,
    appended_at,
    try(decode(msg_key)) AS msg_key,
    texts['date_UTC'] AS date_utc,
    numbers['temperature_2m'] AS temperature_2m,
    numbers['relative_humidity_2m'] AS relative_humidity_2m,
    numbers['dew_point_2m'] AS dew_point_2m,
    numbers['apparent_temperature'] AS apparent_temperature,
    numbers['precipitation'] AS precipitation,
    TRY_CAST(integers['weather_code'] AS INT) AS weather_code,
    numbers['wind_speed_10m'] AS wind_speed_10m,
    numbers['wind_speed_100m'] AS wind_speed_100m,
    numbers['wind_direction_10m'] AS wind_direction_10m,
    numbers['wind_direction_100m'] AS wind_direction_100m,
    TRY_CAST(integers['is_day'] AS INT) AS is_day,
    numbers['sunshine_duration'] AS sunshine_duration,
    integers['location_id'] AS location_id,
    numbers['latitude'] AS latitude,
    numbers['longitude'] AS longitude,
    numbers['elevation'] AS elevation,
    texts['city'] AS city,
    texts['timezone'] AS timezone,
    TRY_CAST(integers['UtcOffsetSeconds'] AS INT) AS utc_offset_seconds,
    texts['date'] AS date_local
FROM topic_messages LEFT JOIN fields USING (msg_offset)
