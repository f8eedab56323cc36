-- uses: dedup_rows
WITH cells AS (
    SELECT *
    FROM (SELECT location_id, date_local, COLUMNS(* EXCLUDE (location_id, date_local))::VARCHAR FROM dedup_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (location_id, date_local))))
), table_order AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE weather_data)
), varying AS (
    SELECT location_id, date_local, column_name
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT [IF(text = '-0.0', '0.0', text)]) > 1
), differences AS (
    SELECT location_id, date_local, string_agg(column_name, ',' ORDER BY position) AS differing_columns
    FROM varying JOIN table_order USING (column_name)
    GROUP BY ALL
)
SELECT
    location_id,
    date_local,
    count(*) AS versions,
    differing_columns,
    max(temperature_2m) FILTER (isfinite(temperature_2m))
        - min(temperature_2m) FILTER (isfinite(temperature_2m)) AS temperature_spread,
    max(precipitation) FILTER (isfinite(precipitation))
        - min(precipitation) FILTER (isfinite(precipitation)) AS precipitation_spread
FROM dedup_rows JOIN differences USING (location_id, date_local)
GROUP BY location_id, date_local, differing_columns
