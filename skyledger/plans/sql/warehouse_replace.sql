-- uses: dedup_rows as readings, staging_types
SELECT * FROM staging_types
