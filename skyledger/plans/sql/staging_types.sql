-- The rows of `readings`, which the statement that uses this one names, with the warehouse types.
SELECT
    IF(regexp_full_match(msg_key, '[0-9]+'), TRY_CAST(msg_key AS BIGINT), NULL) AS msg_key,
    date_utc,
    IF(isnan(COLUMNS('_2m$|^apparent|^precipitation')), NULL, COLUMNS('_2m$|^apparent|^precipitation')),
    weather_code::BIGINT AS weather_code,
    IF(isnan(COLUMNS('^wind_')), NULL, COLUMNS('^wind_')),
    is_day::BIGINT AS is_day,
    IF(isnan(sunshine_duration), NULL, sunshine_duration) AS sunshine_duration,
    location_id,
    IF(isnan(COLUMNS('^(latitude|longitude|elevation)$')), NULL, COLUMNS('^(latitude|longitude|elevation)$')),
    city,
    timezone,
    utc_offset_seconds::BIGINT AS utc_offset_seconds,
    date_local
FROM readings
