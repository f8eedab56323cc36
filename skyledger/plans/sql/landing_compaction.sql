SELECT
    date_trunc('month', date_local)::DATE AS local_month,
    location_id,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    max(copies) AS most_copies
FROM (SELECT *, count(*) AS copies FROM weather_data GROUP BY ALL)
GROUP BY ALL
