-- Every message as a landing row, after its offset and time of arrival.
-- uses: unpacked_messages
WITH split AS (
    SELECT
        *,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$' AS iso,
        TRY_CAST(regexp_extract(date_utc, iso, 3) AS INT) * 60
            + coalesce(TRY_CAST(regexp_extract(date_utc, iso, 4) AS INT), 0) AS zone_minutes
    FROM unpacked_messages
)
SELECT * EXCLUDE (iso, zone_minutes) REPLACE (
    TRY_CAST(regexp_extract(date_utc, iso, 1) AS TIMESTAMP)
        - to_minutes(coalesce(zone_minutes, 0) * IF(regexp_extract(date_utc, iso, 2) = '-', -1, 1)) AS date_utc,
    TRY_CAST(regexp_extract(date_local, iso, 1) AS TIMESTAMP) AS date_local
)
FROM split
