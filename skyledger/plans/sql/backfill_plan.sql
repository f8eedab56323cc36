-- uses: hourly_values
WITH wanted AS (
    SELECT DISTINCT location_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS local_day
    FROM archive_requests
    WHERE location_id IS NOT NULL
), incomplete AS (
    SELECT location_id, local_day, 24 - count(local_hour) AS missing
    FROM wanted LEFT JOIN hourly_values USING (location_id, local_day)
    GROUP BY ALL
    HAVING missing > 0
), labelled AS (
    SELECT *, local_day - (row_number() OVER (PARTITION BY location_id ORDER BY local_day))::INT AS run FROM incomplete
), runs AS (
    SELECT location_id, min(local_day) AS start_date, max(local_day) AS end_date, sum(missing)::BIGINT AS missing_hours
    FROM labelled
    GROUP BY location_id, run, date_trunc('month', local_day)
)
SELECT *, row_number() OVER (ORDER BY start_date, location_id) AS request_no, (request_no - 1) // 10000 + 1 AS run_day
FROM runs
