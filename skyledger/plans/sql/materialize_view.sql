-- uses: known_readings as readings, fact_model
SELECT * FROM fact_model
