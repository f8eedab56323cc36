-- uses: neighbour_pairs, hourly_values
WITH present AS (
    SELECT location_id, local_hour, temperature FROM hourly_values WHERE temperature IS NOT NULL
), offsets AS (
    SELECT location_a, location_b, avg(a.temperature - b.temperature) AS usual
    FROM neighbour_pairs
    JOIN present AS a ON a.location_id = location_a
    JOIN present AS b ON b.location_id = location_b AND b.local_hour = a.local_hour
    GROUP BY ALL
    HAVING count(*) >= 48
), gaps AS (
    SELECT location_id, lag(local_hour) OVER (PARTITION BY location_id ORDER BY local_hour) AS before, local_hour AS after
    FROM present
    QUALIFY after > before + INTERVAL 7 HOUR
)
SELECT gaps.location_id, local_hour, count(*) AS neighbours, median(temperature + usual) AS temperature
FROM gaps
JOIN offsets ON location_a = gaps.location_id
JOIN present ON present.location_id = location_b AND local_hour > before AND local_hour < after
GROUP BY ALL
