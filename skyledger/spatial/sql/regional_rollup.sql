-- uses: location_positions, nearest_places, hourly_values
WITH states AS (
    SELECT location_id, coalesce(address['state'], '') AS state
    FROM location_positions LEFT JOIN nearest_places USING (latitude, longitude)
)
SELECT
    ['state_day', 'state', 'day', 'all'][grouping(state, local_day) + 1] AS grain,
    state,
    local_day,
    count(DISTINCT location_id) AS locations,
    count(*) AS hour_count,
    avg(temperature) AS mean_temperature,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(mm) AS mean_precipitation
FROM hourly_values JOIN states USING (location_id)
WHERE temperature IS NOT NULL AND mm IS NOT NULL
GROUP BY CUBE (state, local_day)
HAVING hour_count > 0
