-- uses: reported_positions
WITH RECURSIVE links AS (
    SELECT DISTINCT a.location_id, b.location_id AS linked_id
    FROM reported_positions AS a
    JOIN reported_positions AS b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) <= 10
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.location_id, links.linked_id FROM reached JOIN links ON links.location_id = reached.linked_id
)
SELECT location_id, min(linked_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY location_id
