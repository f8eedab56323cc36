-- arg_max skips null values, so a hole never erases.
-- uses: unnest_hourly
SELECT
    location_id,
    date_utc,
    arg_max(COLUMNS(* EXCLUDE (location_id, date_utc, response_id, fetched_at)), (fetched_at, response_id)),
    arg_max(response_id, (fetched_at, response_id)) AS response_id
FROM (SELECT unnest_hourly.*, fetched_at FROM unnest_hourly JOIN archive_responses USING (response_id))
WHERE location_id IS NOT NULL
GROUP BY location_id, date_utc
