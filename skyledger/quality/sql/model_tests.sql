-- uses: dedup_rows, stg_cities, stg_temperatures, fact_weather
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'staging_key_unique' AS test_name, count(msg_key) AS failures
    FROM (SELECT msg_key FROM dedup_rows GROUP BY msg_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'staging_location_filled', count(*) FROM dedup_rows WHERE location_id IS NULL
    UNION ALL
    SELECT 'staging_date_filled', count(*) FROM dedup_rows WHERE date_local IS NULL
    UNION ALL
    SELECT 'cities_id_unique', count(location_id)
    FROM (SELECT location_id FROM stg_cities GROUP BY location_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'cities_name_filled', count(*) FROM stg_cities WHERE coalesce(city, '') = ''
    UNION ALL
    SELECT 'daily_has_city', count(*) FROM stg_temperatures ANTI JOIN stg_cities USING (location_id)
    UNION ALL
    SELECT 'fact_grain_unique', count(*)
    FROM (SELECT 1 FROM fact_weather GROUP BY "Date", location_id HAVING count(*) > 1)
)
