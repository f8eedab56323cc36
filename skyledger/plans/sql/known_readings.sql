-- The landed rows and the decoded messages together.
-- uses: stream_ingest
SELECT * FROM weather_data UNION ALL SELECT * FROM stream_ingest
