-- uses: published_records as readings, fact_model
SELECT * FROM fact_model
