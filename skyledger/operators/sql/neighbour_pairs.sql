-- The ordered pairs of different locations at most 30 km apart.
-- uses: location_positions
SELECT a.location_id AS location_a, b.location_id AS location_b
FROM location_positions AS a
JOIN location_positions AS b ON b.latitude BETWEEN a.latitude - 0.3 AND a.latitude + 0.3
WHERE a.location_id <> b.location_id
  AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
  ))) <= 30
