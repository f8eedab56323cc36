-- uses: location_positions, daily_extremes
WITH grid_rows AS (
    SELECT *, (round(latitude * 4) + unnest(range(-2, 3))) / 4 AS grid_latitude FROM location_positions
), distances AS (
    SELECT
        location_id,
        grid_latitude,
        grid_longitude,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(grid_latitude)) * sin(radians(grid_longitude - longitude) / 2) ^ 2
        ))) AS km
    FROM (SELECT *, unnest(range(-720, 720)) / 4 AS grid_longitude FROM grid_rows WHERE abs(grid_latitude) <= 90)
)
SELECT
    local_day,
    grid_latitude,
    grid_longitude,
    count(*) AS locations,
    sum(high / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS high
FROM distances JOIN daily_extremes USING (location_id)
WHERE km <= 30 AND daily_extremes.high IS NOT NULL
GROUP BY ALL
