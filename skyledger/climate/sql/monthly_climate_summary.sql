-- uses: daily_extremes
SELECT
    location_id,
    local_month,
    count(high)::INT AS day_count,
    avg(high) AS mean_high,
    avg(low) AS mean_low,
    max(high) AS highest,
    first(local_day ORDER BY high DESC NULLS LAST, local_day) AS highest_day,
    min(low) AS lowest,
    first(local_day ORDER BY low NULLS LAST, local_day) AS lowest_day,
    sum(total) AS precipitation_mm,
    (count(*) FILTER (rounded_total >= 1))::INT AS wet_days
FROM daily_extremes
GROUP BY ALL
HAVING day_count > 0
