-- uses: daily_extremes
WITH dry AS (
    SELECT *, local_day - (row_number() OVER (PARTITION BY location_id ORDER BY local_day))::INT AS run
    FROM daily_extremes
    WHERE measured_hours = 24 AND rounded_total < 1
), spells AS (
    SELECT
        location_id,
        min(local_day) AS first_day,
        max(local_day) AS last_day,
        count(*)::INT AS dry_days,
        round(sum(rounded_total), 2) AS total_mm
    FROM dry
    GROUP BY location_id, run
    HAVING dry_days >= 3
)
SELECT spells.*, coalesce(rounded_total >= 1, false) AS ended_by_rain
FROM spells
LEFT JOIN daily_extremes AS following ON following.location_id = spells.location_id AND local_day = last_day + 1
