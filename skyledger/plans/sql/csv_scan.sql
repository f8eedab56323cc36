-- uses: csv_to_topic
SELECT * EXCLUDE (msg_key) REPLACE (
    TRY_CAST(date_utc AS TIMESTAMP) AS date_utc,
    TRY_CAST(date_local AS TIMESTAMP) AS date_local
)
FROM csv_to_topic
