-- The distinct readings with one row per measure.
-- uses: dedup_rows
SELECT *
FROM (
    SELECT location_id, date_local, COLUMNS('_2m$|^wind_|^apparent|^precip|^weather_code|^is_day|^sunshine')::DOUBLE
    FROM dedup_rows
) UNPIVOT INCLUDE NULLS (reading FOR measure IN (COLUMNS(* EXCLUDE (location_id, date_local))))
