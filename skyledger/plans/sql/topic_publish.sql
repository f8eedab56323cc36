-- uses: dedup_rows
SELECT
    strftime(date_local, '%Y%m%d%H%M%S') || printf('%03d', location_id) AS msg_key,
    * REPLACE (date_trunc('second', date_utc) AS date_utc, date_trunc('second', date_local) AS date_local)
FROM (SELECT * EXCLUDE (msg_key) FROM dedup_rows)
WHERE city IS NOT NULL AND timezone IS NOT NULL AND isfinite(COLUMNS(* EXCLUDE (city, timezone)))
