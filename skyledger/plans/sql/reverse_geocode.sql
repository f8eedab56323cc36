-- uses: nearest_places
SELECT location_id, latitude, longitude, place_id, distance_km, coalesce(address['city'], '') AS city
FROM (SELECT DISTINCT location_id, latitude, longitude FROM archive_responses WHERE http_status = 200)
LEFT JOIN nearest_places USING (latitude, longitude)
