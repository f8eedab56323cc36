-- uses: archive_records
SELECT response_id, date_utc, location_id, latitude, longitude, elevation, city, timezone, utc_offset_seconds
FROM archive_records
