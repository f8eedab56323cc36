SELECT * FROM weather_data
