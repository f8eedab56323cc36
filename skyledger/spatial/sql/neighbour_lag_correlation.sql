-- uses: neighbour_pairs, hourly_values
SELECT
    location_a,
    location_b,
    lag_hours,
    count(*) AS matched_hours,
    IF(min(a.mm) < max(a.mm) AND min(b.mm) < max(b.mm), corr(a.mm, b.mm), NULL) AS correlation
FROM (SELECT *, unnest(range(-3, 4))::INT AS lag_hours FROM neighbour_pairs WHERE location_a < location_b)
JOIN hourly_values AS a ON a.location_id = location_a
JOIN hourly_values AS b ON b.location_id = location_b AND b.local_hour = a.local_hour + to_hours(lag_hours)
WHERE a.mm IS NOT NULL AND b.mm IS NOT NULL
GROUP BY ALL
HAVING matched_hours >= 48
