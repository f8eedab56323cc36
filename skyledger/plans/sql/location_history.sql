WITH cleaned AS (
    SELECT
        location_id,
        date_local,
        IF(isnan(latitude), NULL, latitude) AS latitude,
        IF(isnan(longitude), NULL, longitude) AS longitude,
        IF(isnan(elevation), NULL, elevation) AS elevation,
        city,
        timezone
    FROM weather_data
    WHERE location_id IS NOT NULL AND date_local IS NOT NULL
), agreed AS (
    SELECT *, (latitude, longitude, elevation, city, timezone) AS attributes
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY location_id, date_local ORDER BY latitude, longitude, elevation, city, timezone
    ) = 1
), changes AS (
    SELECT *
    FROM agreed
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY location_id ORDER BY date_local)
)
SELECT
    location_id,
    (row_number() OVER in_order)::INT AS version_no,
    latitude,
    longitude,
    elevation,
    city,
    timezone,
    date_local AS valid_from,
    lead(date_local) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY location_id ORDER BY date_local)
