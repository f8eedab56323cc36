-- uses: archive_records
SELECT * EXCLUDE (response_id) FROM archive_records
