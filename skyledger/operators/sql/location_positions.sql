-- Each location's least valid position.
-- uses: reported_positions
SELECT *
FROM reported_positions
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
