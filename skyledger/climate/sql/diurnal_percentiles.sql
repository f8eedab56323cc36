-- uses: hourly_values
SELECT
    location_id,
    local_month,
    hour(local_hour)::INT AS hour_of_day,
    count(*) AS readings,
    avg(temperature) AS mean,
    quantile_cont(temperature, 0.1) AS p10,
    quantile_cont(temperature, 0.5) AS p50,
    quantile_cont(temperature, 0.9) AS p90
FROM hourly_values
WHERE temperature IS NOT NULL
GROUP BY ALL
