-- The daily model after the topic's messages have been merged in.
-- uses: known_readings as readings, daily_model
SELECT * FROM daily_model WHERE "Date" IS NOT NULL AND location_id IS NOT NULL
