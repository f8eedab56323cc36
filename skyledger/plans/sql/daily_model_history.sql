-- uses: decoded_messages
WITH arrived AS (
    SELECT * EXCLUDE (msg_offset, appended_at), min(appended_at::DATE) AS first_day
    FROM decoded_messages
    WHERE location_id IS NOT NULL AND date_local IS NOT NULL
    GROUP BY ALL
), exact AS (
    SELECT
        date_local::DATE AS "Date",
        location_id,
        valid_from,
        max(temperature_2m) AS MaxTemperature,
        min(temperature_2m) AS MinTemperature,
        max(apparent_temperature) AS MaxApparentTemperature,
        min(apparent_temperature) AS MinApparentTemperature,
        sum(precipitation) AS AccumPrecipitation
    FROM arrived JOIN (SELECT DISTINCT first_day AS valid_from FROM arrived) ON first_day <= valid_from
    GROUP BY ALL
), reported AS (
    SELECT
        "Date",
        location_id,
        coalesce(round(TRY_CAST(COLUMNS('^(M|A).*') AS DECIMAL(18, 9)), 2)::DOUBLE, COLUMNS('^(M|A).*')) AS '\0',
        valid_from
    FROM exact
), restated AS (
    SELECT *, [MaxTemperature, MinTemperature, MaxApparentTemperature, MinApparentTemperature, AccumPrecipitation] AS all_five
    FROM reported
    QUALIFY all_five IS DISTINCT FROM lag(all_five) OVER (PARTITION BY "Date", location_id ORDER BY valid_from)
)
SELECT
    "Date",
    location_id,
    (row_number() OVER in_order)::INT AS version_no,
    * EXCLUDE ("Date", location_id, all_five),
    lead(valid_from) OVER in_order AS valid_to
FROM restated
WINDOW in_order AS (PARTITION BY "Date", location_id ORDER BY valid_from)
