-- uses: measure_values
SELECT DISTINCT location_id, date_local, measure, reading
FROM measure_values AS landed
WHERE isfinite(reading) AND EXISTS (
    SELECT 1
    FROM archive_requests AS asked
    WHERE asked.location_id = landed.location_id
      AND landed.date_local::DATE BETWEEN start_date AND end_date
      AND list_contains(variables, measure)
)
