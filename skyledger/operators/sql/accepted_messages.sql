-- The key and coerced fields of each post and CSV line that passes the type check.
-- uses: judged_records
SELECT
    source,
    left(translate(texts[21], '- :', ''), 14) || printf('%03d', texts[14]::DECIMAL(38, 18)::BIGINT) AS msg_key,
    texts[1] AS date_utc,
    texts[2]::DOUBLE AS temperature_2m,
    texts[3]::DOUBLE AS relative_humidity_2m,
    texts[4]::DOUBLE AS dew_point_2m,
    texts[5]::DOUBLE AS apparent_temperature,
    texts[6]::DOUBLE AS precipitation,
    texts[7]::DOUBLE::INT AS weather_code,
    texts[8]::DOUBLE AS wind_speed_10m,
    texts[9]::DOUBLE AS wind_speed_100m,
    texts[10]::DOUBLE AS wind_direction_10m,
    texts[11]::DOUBLE AS wind_direction_100m,
    texts[12]::DOUBLE::INT AS is_day,
    texts[13]::DOUBLE AS sunshine_duration,
    texts[14]::DECIMAL(38, 18)::BIGINT AS location_id,
    texts[15]::DOUBLE AS latitude,
    texts[16]::DOUBLE AS longitude,
    texts[17]::DOUBLE AS elevation,
    texts[18] AS city,
    texts[19] AS timezone,
    texts[20]::DOUBLE::INT AS utc_offset_seconds,
    texts[21] AS date_local
FROM judged_records
WHERE errors = ''
