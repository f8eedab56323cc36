-- uses: response_shape_audit
WITH instants AS (
    SELECT response_id, location_id, hourly, unnest(range(axis_length)) AS position
    FROM archive_responses JOIN response_shape_audit USING (response_id)
    WHERE verdict = 'ok'
), converted AS (
    SELECT
        response_id,
        location_id,
        make_timestamp((hourly.time_start + position * hourly.step_seconds) * 1000000) AS date_utc,
        [IF(isfinite(series[position + 1]), series[position + 1], NULL) FOR series IN hourly.variables] AS floats,
        [value::VARCHAR::DOUBLE FOR value IN floats] AS doubles
    FROM instants
)
SELECT
    response_id,
    location_id,
    date_utc,
    doubles[1] AS temperature_2m,
    doubles[2] AS relative_humidity_2m,
    doubles[3] AS dew_point_2m,
    doubles[4] AS apparent_temperature,
    doubles[5] AS precipitation,
    TRY_CAST(trunc(floats[6]) AS INT) AS weather_code,
    doubles[7] AS wind_speed_10m,
    doubles[8] AS wind_speed_100m,
    doubles[9] AS wind_direction_10m,
    doubles[10] AS wind_direction_100m,
    TRY_CAST(trunc(floats[11]) AS INT) AS is_day,
    doubles[12] AS sunshine_duration
FROM converted
