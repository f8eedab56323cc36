-- uses: weather_data as readings, staging_types
SELECT * FROM staging_types
