-- uses: decoded_messages
SELECT
    location_id, msg_offset, date_utc, city, temperature_2m, apparent_temperature, precipitation, wind_speed_10m, family
FROM decoded_messages LEFT JOIN weather_codes USING (weather_code)
WHERE location_id IS NOT NULL AND date_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date_utc DESC, msg_offset DESC) = 1
