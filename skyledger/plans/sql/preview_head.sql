-- uses: unnest_hourly
SELECT * FROM unnest_hourly ORDER BY location_id NULLS LAST, date_utc, response_id LIMIT 5
