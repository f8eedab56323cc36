-- uses: hourly_values
SELECT
    location_id,
    local_month,
    local_day,
    max(temperature) AS high,
    min(temperature) AS low,
    sum(mm) AS total,
    round(sum(mm)::DECIMAL(18, 9), 2)::DOUBLE AS rounded_total,
    count(mm) AS measured_hours,
    max(wind) AS wind
FROM hourly_values
GROUP BY ALL
