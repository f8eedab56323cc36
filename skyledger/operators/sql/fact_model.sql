-- The fact over `readings`, which the statement that uses this one names.
-- uses: daily_model
WITH locations AS (
    SELECT DISTINCT
        location_id,
        IF(isnan(latitude), NULL, latitude) AS latitude,
        IF(isnan(longitude), NULL, longitude) AS longitude,
        IF(isnan(elevation), NULL, elevation) AS elevation,
        city,
        timezone
    FROM readings
)
SELECT "Date", location_id, city, latitude, longitude, daily_model.* EXCLUDE ("Date", location_id)
FROM daily_model JOIN locations USING (location_id)
