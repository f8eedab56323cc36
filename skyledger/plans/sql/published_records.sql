-- The hourly records of the fetched responses that fall in the date range and have no null or non-finite field.
-- uses: archive_records, archive_extract
SELECT * EXCLUDE (response_id)
FROM archive_records
WHERE response_id IN (SELECT response_id FROM archive_extract WHERE outcome = 'fetched')
  AND date_local::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND isfinite(latitude) AND isfinite(longitude) AND isfinite(elevation)
  AND COLUMNS(*) IS NOT NULL
