-- uses: weather_data as readings, daily_model
SELECT * FROM daily_model
