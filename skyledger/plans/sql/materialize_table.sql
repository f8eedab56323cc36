-- uses: stg_cities, stg_temperatures
SELECT 'stg_cities' AS table_name, count(*) AS row_count, count(DISTINCT location_id) AS locations FROM stg_cities
UNION ALL
SELECT 'stg_temperatures', count(*), count(DISTINCT location_id) FROM stg_temperatures
