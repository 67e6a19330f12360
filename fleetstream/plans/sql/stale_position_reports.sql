-- Reports whose fix is more than 600 seconds older than the report.
SELECT "partition", "offset", bikeNum, datePosition, lastUpdate,
       CAST(floor(epoch_us(lastUpdate) / 1000000 - epoch_us(datePosition) / 1000000) AS BIGINT) AS age_seconds
FROM typed
WHERE floor((epoch_us(lastUpdate) - epoch_us(datePosition)) / 1000000) > 600
