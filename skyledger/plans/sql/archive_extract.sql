WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS call_no
    FROM archive_responses
), last_calls AS (
    SELECT request_id, call_no, IF(http_status = 200, response_id, NULL) AS answer
    FROM calls
    WHERE call_no <= 6
    QUALIFY call_no = coalesce(
        min(call_no) FILTER (http_status NOT IN (500, 502, 504)) OVER (PARTITION BY request_id),
        max(call_no) OVER (PARTITION BY request_id)
    )
), in_turn AS (
    SELECT request_id, call_no, answer, first_value(answer IGNORE NULLS) OVER earlier_equals AS cached
    FROM archive_requests LEFT JOIN last_calls USING (request_id)
    WINDOW earlier_equals AS (
        PARTITION BY location_id, latitude, longitude, start_date, end_date, variables, timezone
        ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    request_id,
    CASE WHEN cached IS NOT NULL THEN 'cached' WHEN answer IS NOT NULL THEN 'fetched' ELSE 'failed' END AS outcome,
    IF(cached IS NULL, coalesce(call_no, 0), 0)::INT AS calls,
    coalesce(cached, answer) AS response_id
FROM in_turn
