-- uses: unnest_hourly
SELECT response_id, date_utc, weather_code, is_day FROM unnest_hourly
