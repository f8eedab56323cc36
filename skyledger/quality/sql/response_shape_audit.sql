WITH measured AS (
    SELECT
        response_id,
        hourly,
        CASE WHEN hourly.step_seconds > 0 AND hourly.time_end >= hourly.time_start
            THEN (hourly.time_end - hourly.time_start + hourly.step_seconds - 1) // hourly.step_seconds
        END AS axis_length
    FROM archive_responses
    WHERE http_status = 200
)
SELECT
    response_id,
    CASE
        WHEN hourly IS NULL THEN 'no_hourly'
        WHEN axis_length IS NULL THEN 'bad_axis'
        WHEN len(hourly.variables) IS DISTINCT FROM 12 THEN 'wrong_count'
        WHEN len([1 FOR series IN hourly.variables IF len(series) = axis_length]) < 12 THEN 'wrong_length'
        ELSE 'ok'
    END AS verdict,
    axis_length,
    coalesce(len([1 FOR value IN flatten(hourly.variables) IF isfinite(value) IS NOT TRUE]), 0) AS missing_values
FROM measured
