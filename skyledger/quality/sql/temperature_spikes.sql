-- uses: hourly_values
SELECT
    location_id,
    local_hour,
    any_temperature AS temperature,
    median(any_temperature) OVER around AS local_median,
    any_temperature - local_median AS deviation
FROM hourly_values
WHERE any_temperature IS NOT NULL
WINDOW around AS (
    PARTITION BY location_id ORDER BY local_hour RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND abs(round(deviation, 6)) > 8
