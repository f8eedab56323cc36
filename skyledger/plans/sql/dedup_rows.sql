SELECT DISTINCT * FROM weather_data
