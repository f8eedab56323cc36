-- uses: stream_ingest as readings, daily_model
SELECT * FROM daily_model WHERE "Date" IS NOT NULL AND location_id IS NOT NULL
