-- Every distinct valid position of each location.
SELECT DISTINCT location_id, latitude, longitude
FROM weather_data
WHERE location_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
