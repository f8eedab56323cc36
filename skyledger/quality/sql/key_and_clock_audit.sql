-- uses: dedup_rows
SELECT
    location_id,
    count(*) AS distinct_rows,
    count(*) FILTER (msg_key IS NULL) AS null_key,
    count(msg_key) FILTER (
        NOT regexp_full_match(msg_key, '[0-9]+') OR TRY_CAST(msg_key AS BIGINT) IS NULL
    ) AS unstageable_key,
    count(*) FILTER (msg_key <> strftime(date_local, '%Y%m%d%H%M%S') || printf('%03d', location_id)) AS wrong_key,
    count(*) FILTER (date_local <> date_utc + to_seconds(utc_offset_seconds)) AS wrong_clock,
    count(*) FILTER (date_local <> date_trunc('hour', date_local)) AS off_hour
FROM dedup_rows
GROUP BY location_id
