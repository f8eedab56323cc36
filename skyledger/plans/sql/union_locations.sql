-- uses: normalize_hourly, csv_scan
SELECT * FROM normalize_hourly UNION ALL BY NAME SELECT * FROM csv_scan
