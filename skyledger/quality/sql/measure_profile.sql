-- uses: measure_values
SELECT
    date_trunc('month', date_local)::DATE AS local_month,
    measure,
    count(*) AS row_count,
    count(*) - count(reading) AS null_count,
    count(reading) - count(usable) AS nonfinite_count,
    count(DISTINCT usable) AS distinct_values,
    min(usable) AS lowest,
    max(usable) AS highest,
    avg(usable) AS mean,
    stddev_samp(usable) AS std_dev
FROM (SELECT *, IF(isfinite(reading), reading, NULL) AS usable FROM measure_values)
GROUP BY ALL
