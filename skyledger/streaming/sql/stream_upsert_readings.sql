-- uses: decoded_messages
SELECT * EXCLUDE (appended_at)
FROM decoded_messages
WHERE location_id IS NOT NULL AND date_local IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY location_id, date_local)
