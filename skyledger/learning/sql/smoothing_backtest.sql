-- uses: complete_days
WITH RECURSIVE days AS (
    SELECT
        location_id,
        high,
        row_number() OVER (PARTITION BY location_id ORDER BY local_day) AS day_no,
        count(*) OVER (PARTITION BY location_id) AS day_count
    FROM complete_days
), replayed AS (
    SELECT location_id, day_no, day_count, unnest(range(1, 11)) / 10 AS alpha, high AS level, 0::DOUBLE AS squares
    FROM days
    WHERE day_no = 1 AND day_count >= 5
    UNION ALL
    SELECT
        days.location_id,
        days.day_no,
        days.day_count,
        alpha,
        alpha * high + (1 - alpha) * level,
        squares + (high - level) ^ 2
    FROM replayed JOIN days ON days.location_id = replayed.location_id AND days.day_no = replayed.day_no + 1
)
SELECT location_id, day_count::INT AS day_count, alpha, sqrt(squares / (day_count - 1)) AS rmse, level AS next_high
FROM replayed
WHERE day_no = day_count
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY round(rmse, 9), alpha) = 1
