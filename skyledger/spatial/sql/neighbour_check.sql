-- uses: neighbour_pairs, complete_days
WITH elevations AS (
    SELECT location_id, coalesce(min(elevation) FILTER (isfinite(elevation)), 0) AS elevation
    FROM weather_data
    GROUP BY location_id
), days AS (
    SELECT location_id, local_day, mean + 0.0065 * elevation AS sea_level_mean
    FROM complete_days JOIN elevations USING (location_id)
)
SELECT
    a.*,
    count(*) AS neighbours,
    median(b.sea_level_mean) AS neighbour_median,
    abs(round(a.sea_level_mean - neighbour_median, 6)) > 2 AS suspect
FROM days AS a
JOIN neighbour_pairs ON location_a = a.location_id
JOIN days AS b ON b.location_id = location_b AND b.local_day = a.local_day
GROUP BY a.location_id, a.local_day, a.sea_level_mean
HAVING neighbours >= 3
