-- uses: hourly_values
WITH hazards AS (
    SELECT
        location_id,
        date_trunc('week', local_day)::DATE AS week_start,
        temperature <= 0
            AND max(mm) OVER (PARTITION BY location_id ORDER BY local_hour RANGE INTERVAL 3 HOUR PRECEDING) > 0 AS ice,
        family = 'snow' AS snow,
        family = 'fog' AS fog,
        wind >= 40 AS gale
    FROM hourly_values LEFT JOIN weather_codes USING (weather_code)
)
SELECT
    location_id,
    week_start,
    count(*)::INT AS hours_present,
    (count(*) FILTER (ice))::INT AS ice_hours,
    (count(*) FILTER (snow))::INT AS snow_hours,
    (count(*) FILTER (fog))::INT AS fog_hours,
    (count(*) FILTER (gale))::INT AS wind_hours,
    (count(*) FILTER (ice OR snow OR fog OR gale))::INT AS hazard_hours
FROM hazards
GROUP BY ALL
