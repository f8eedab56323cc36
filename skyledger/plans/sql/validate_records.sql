-- uses: judged_records
SELECT post_id, coalesce(errors = '', false) AS accepted, coalesce(errors, 'body') AS errors
FROM posted_records LEFT JOIN judged_records ON source = 'post' AND id = post_id
