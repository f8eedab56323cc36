-- uses: warehouse_replace
SELECT * FROM warehouse_replace
