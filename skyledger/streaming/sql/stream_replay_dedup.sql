-- uses: stream_ingest
SELECT *, 2 * count(*) AS copies FROM stream_ingest GROUP BY ALL
