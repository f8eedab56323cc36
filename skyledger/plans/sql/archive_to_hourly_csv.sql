-- uses: normalize_hourly
SELECT * FROM normalize_hourly
