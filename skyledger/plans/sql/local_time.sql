SELECT location_id, date_utc, date_utc + INTERVAL 32400 SECOND AS date_local FROM weather_data
