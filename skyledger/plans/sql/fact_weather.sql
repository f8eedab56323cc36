-- uses: weather_data as readings, fact_model
SELECT * FROM fact_model
