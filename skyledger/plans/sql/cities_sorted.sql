-- uses: stg_cities
SELECT * FROM stg_cities ORDER BY location_id NULLS FIRST
