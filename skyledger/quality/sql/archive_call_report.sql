SELECT
    fetched_at::DATE AS call_day,
    count(*) AS calls,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (http_status = 200) AS answered,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status >= 500) AS server_errors,
    calls - answered - rate_limited - server_errors AS refused,
    calls / 10000 AS quota_share
FROM archive_responses
GROUP BY call_day
