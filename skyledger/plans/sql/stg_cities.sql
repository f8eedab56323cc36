SELECT DISTINCT
    location_id,
    IF(isnan(latitude), NULL, latitude) AS latitude,
    IF(isnan(longitude), NULL, longitude) AS longitude,
    IF(isnan(elevation), NULL, elevation) AS elevation,
    city,
    timezone
FROM weather_data
