-- The daily model over `readings`, which the statement that uses this one names.
WITH exact AS (
    SELECT
        date_local::DATE AS "Date",
        location_id,
        max(IF(isnan(temperature_2m), NULL, temperature_2m)) AS MaxTemperature,
        min(IF(isnan(temperature_2m), NULL, temperature_2m)) AS MinTemperature,
        max(IF(isnan(apparent_temperature), NULL, apparent_temperature)) AS MaxApparentTemperature,
        min(IF(isnan(apparent_temperature), NULL, apparent_temperature)) AS MinApparentTemperature,
        sum(IF(isnan(precipitation), NULL, precipitation)) AS AccumPrecipitation
    FROM (SELECT DISTINCT * FROM readings)
    GROUP BY ALL
)
SELECT
    "Date",
    location_id,
    coalesce(round(TRY_CAST(COLUMNS('^(M|A).*') AS DECIMAL(18, 9)), 2)::DOUBLE, COLUMNS('^(M|A).*')) AS '\0'
FROM exact
