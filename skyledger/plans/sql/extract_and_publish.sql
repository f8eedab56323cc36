-- uses: published_records
SELECT
    strftime(date_local, '%Y%m%d%H%M%S') || printf('%03d', location_id) AS msg_key,
    * REPLACE (
        strftime(date_utc, '%Y-%m-%d %H:%M:%S+00:00') AS date_utc,
        strftime(date_local, '%Y-%m-%d %H:%M:%S') AS date_local
    )
FROM published_records
