-- uses: decoded_messages
SELECT
    location_id,
    appended_at AS silent_from,
    lead(appended_at) OVER (PARTITION BY location_id ORDER BY appended_at) AS resumed_at
FROM decoded_messages
WHERE location_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(appended_at) FROM topic_messages)) > silent_from + INTERVAL 3 HOUR
