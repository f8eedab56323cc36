-- uses: hourly_values
WITH RECURSIVE days AS (
    SELECT
        location_id,
        local_day,
        coalesce(sum(mm), 0) - 0.5 * coalesce(sum(sunshine), 0) / 3600 AS net_mm,
        row_number() OVER (PARTITION BY location_id ORDER BY local_day) AS day_no
    FROM hourly_values
    GROUP BY location_id, local_day
), carried AS (
    SELECT *, 20 + net_mm AS level FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, least(greatest(level, 0), 20) + days.net_mm
    FROM carried JOIN days ON days.location_id = carried.location_id AND days.day_no = carried.day_no + 1
)
SELECT
    location_id,
    local_day,
    net_mm,
    least(greatest(level, 0), 20) AS water_mm,
    greatest(level - 20, 0) AS runoff_mm,
    greatest(-level, 0) AS deficit_mm
FROM carried
