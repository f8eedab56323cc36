-- uses: complete_days
WITH looked_back AS (
    SELECT
        location_id,
        local_day,
        high,
        coalesce(list(high) OVER (in_order RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), []) AS baseline,
        max(high) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
    FROM complete_days
    WINDOW in_order AS (PARTITION BY location_id ORDER BY local_day)
)
SELECT
    location_id,
    local_day,
    high,
    len(baseline)::INT AS baseline_days,
    IF(baseline_days >= 5, list_avg(baseline), NULL) AS baseline_mean,
    IF(list_unique(baseline) > 1, (high - baseline_mean) / list_stddev_samp(baseline), NULL) AS z_score,
    coalesce(high > record, false) AS is_record
FROM looked_back
