-- uses: refreshed_days as merged, stg_temperatures as stored
SELECT
    merged.*,
    CASE
        WHEN stored.location_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged LEFT JOIN stored ON merged."Date" = stored."Date" AND merged.location_id = stored.location_id
