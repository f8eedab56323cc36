-- For each valid position in the responses or the readings: the nearest gazetteer place within 25 km.
WITH positions AS (
    SELECT latitude, longitude FROM archive_responses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    UNION
    SELECT latitude, longitude FROM weather_data WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), places AS (
    SELECT * FROM gazetteer WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    a.latitude,
    a.longitude,
    b.place_id,
    b.address,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_km
FROM positions AS a JOIN places AS b ON b.latitude BETWEEN a.latitude - 0.3 AND a.latitude + 0.3
WHERE distance_km <= 25
QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude ORDER BY distance_km, b.place_id) = 1
