-- uses: stream_ingest as readings, fact_model
SELECT * FROM fact_model
