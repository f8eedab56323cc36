-- uses: hourly_values
WITH hours AS (
    SELECT
        location_id,
        local_month,
        wind_aloft / 3.6 AS speed,
        CASE WHEN speed < 3 OR speed > 25 THEN 0 WHEN speed >= 12 THEN 1 ELSE (speed ^ 3 - 27) / (1728 - 27) END AS used
    FROM hourly_values
    WHERE wind_aloft >= 0
)
SELECT
    location_id,
    local_month,
    count(*) AS hour_count,
    count(*) FILTER (speed < 3) AS calm_hours,
    count(*) FILTER (speed > 25) AS storm_hours,
    3 * sum(used) AS energy_mwh,
    avg(used) AS capacity_factor
FROM hours
GROUP BY ALL
