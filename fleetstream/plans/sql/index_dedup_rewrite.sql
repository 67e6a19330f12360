-- The index documents without redelivered copies: one per content group, parse failures kept.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tags IS NULL, bikeNum, battery, location.lat, location.lon, location IS NULL,
                                            coordX, coordY, address, datePosition, lastUpdate
                               ORDER BY ingest_ts, doc_id) AS rn
  FROM index_documents
)
SELECT doc_id, index_name, ingest_ts, bikeNum, battery, location, coordX, coordY, address, datePosition, lastUpdate, tags, message
FROM ranked
WHERE tags IS NOT NULL OR rn = 1
