-- The 21-column hourly records of the well-formed responses, after their response_id.
-- uses: unnest_hourly, nearest_places
SELECT
    hours.* EXCLUDE (location_id),
    hours.location_id,
    latitude,
    longitude,
    elevation,
    coalesce(address['city'], '') AS city,
    try(decode(timezone_abbreviation)) AS timezone,
    utc_offset_seconds,
    date_utc + INTERVAL 32400 SECOND AS date_local
FROM unnest_hourly AS hours
JOIN archive_responses USING (response_id)
LEFT JOIN nearest_places USING (latitude, longitude)
