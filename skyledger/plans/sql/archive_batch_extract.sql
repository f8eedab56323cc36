WITH sent AS (
    SELECT
        *,
        min(request_id) OVER (
            PARTITION BY location_id, latitude, longitude, start_date, end_date, variables, timezone
        ) AS slot_id
    FROM archive_requests
    WHERE location_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND start_date <= end_date AND len(variables) > 0
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY start_date, end_date, variables, timezone ORDER BY slot_id) - 1 AS turn
    FROM sent
    WHERE request_id = slot_id
), slots AS (
    SELECT
        slot_id,
        min(slot_id) OVER (PARTITION BY start_date, end_date, variables, timezone, turn // 10) AS call_id,
        (turn % 10)::INT AS slot_no
    FROM queued
), answers AS (
    SELECT slot_id, first(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM sent JOIN archive_responses USING (request_id)
    WHERE http_status = 200
    GROUP BY slot_id
)
SELECT
    request_id,
    call_id,
    slot_no,
    response_id,
    CASE WHEN slot_id IS NULL THEN 'invalid' WHEN response_id IS NULL THEN 'unanswered' ELSE 'answered' END AS outcome
FROM archive_requests
LEFT JOIN sent USING (request_id)
LEFT JOIN slots USING (slot_id)
LEFT JOIN answers USING (slot_id)
