-- Reports arriving after an earlier arrival of the same bike with a newer (datePosition, lastUpdate).
, seen AS (
  SELECT *,
    max({'dp': datePosition, 'lu': lastUpdate}) OVER w AS newest_key,
    max(datePosition) OVER w AS newest_seen
  FROM typed WHERE bikeNum IS NOT NULL
  WINDOW w AS (PARTITION BY bikeNum ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT "partition", "offset", bikeNum, datePosition, newest_seen,
       CAST((epoch_us(newest_seen) - epoch_us(datePosition)) // 1000000 AS BIGINT) AS behind_seconds
FROM seen
WHERE newest_key > {'dp': datePosition, 'lu': lastUpdate}
