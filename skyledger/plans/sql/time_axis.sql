-- uses: unnest_hourly
SELECT response_id, date_utc FROM unnest_hourly
