WITH winds AS (
    SELECT location_id, date_local, 10 AS height_m, wind_speed_10m AS speed, wind_direction_10m AS direction
    FROM weather_data
    UNION ALL
    SELECT location_id, date_local, 100, wind_speed_100m, wind_direction_100m FROM weather_data
), strongest AS (
    SELECT *
    FROM winds
    WHERE location_id IS NOT NULL AND date_local IS NOT NULL
      AND isfinite(speed) AND speed >= 0 AND direction BETWEEN 0 AND 360
    QUALIFY row_number() OVER (
        PARTITION BY location_id, height_m, date_trunc('hour', date_local) ORDER BY speed DESC, direction DESC
    ) = 1
), counted AS (
    SELECT
        location_id,
        height_m,
        floor((direction + 11.25) / 22.5)::INT % 16 AS sector,
        list_max([edge FOR edge IN [0, 5, 10, 20, 30, 50] IF edge <= speed]) AS band_from,
        count(*) AS hour_count
    FROM strongest
    GROUP BY ALL
)
SELECT *, hour_count / sum(hour_count) OVER (PARTITION BY location_id, height_m) AS share FROM counted
