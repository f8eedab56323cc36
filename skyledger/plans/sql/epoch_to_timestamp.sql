SELECT
    response_id,
    IF(hourly.time_start BETWEEN -62135596800 AND 253402300799, epoch_ms(hourly.time_start * 1000), NULL) AS axis_start,
    IF(hourly.time_end BETWEEN -62135596800 AND 253402300799, epoch_ms(hourly.time_end * 1000), NULL) AS axis_end
FROM archive_responses
WHERE http_status = 200
