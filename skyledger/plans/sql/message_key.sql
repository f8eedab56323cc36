SELECT location_id, date_local, strftime(date_local, '%Y%m%d%H%M%S') || printf('%03d', location_id) AS msg_key
FROM weather_data
