-- uses: decoded_messages, hourly_values
WITH baseline AS (
    SELECT location_id, hour(local_hour) AS hour_of_day, avg(temperature) AS mean, stddev_samp(temperature) AS deviation
    FROM hourly_values
    GROUP BY ALL
    HAVING count(temperature) >= 5 AND min(temperature) < max(temperature)
)
SELECT
    msg_offset,
    sent.location_id,
    date_local,
    temperature_2m,
    mean AS baseline_mean,
    (temperature_2m - mean) / deviation AS z_score
FROM decoded_messages AS sent
JOIN baseline ON baseline.location_id = sent.location_id AND hour_of_day = hour(date_local)
WHERE isfinite(temperature_2m) AND abs(z_score) > 3
