-- uses: archive_upsert
WITH archived AS (
    SELECT location_id, date_utc, list_value(*COLUMNS(* EXCLUDE (location_id, date_utc, response_id))) AS latest
    FROM archive_upsert
), landed AS (
    SELECT
        location_id,
        date_utc,
        list_value(*COLUMNS('_2m$|^wind_|^apparent|^precip|^weather_code|^is_day|^sunshine')) AS version
    FROM weather_data
), hours AS (
    SELECT
        location_id,
        date_utc,
        bool_or(len([1 FOR n IN range(1, 13) IF latest[n] IS DISTINCT FROM version[n] AND latest[n] IS NOT NULL]) = 0)
            FILTER (version IS NOT NULL) AS agrees
    FROM archived LEFT JOIN landed USING (location_id, date_utc)
    GROUP BY location_id, date_utc
)
SELECT
    location_id,
    (date_utc + INTERVAL 9 HOUR)::DATE AS local_day,
    count(*) AS archive_hours,
    count(*) FILTER (agrees IS NULL) AS missing_hours,
    count(*) FILTER (NOT agrees) AS stale_hours
FROM hours
GROUP BY ALL
HAVING missing_hours + stale_hours > 0
