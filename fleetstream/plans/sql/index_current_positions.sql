-- Each bike's latest stored document by parsed report times, then ingest time and id.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(datePosition, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(datePosition, '%Y-%m-%dT%H:%M:%S') END AS dp,
         CASE WHEN regexp_full_match(lastUpdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_strptime(rpad(CASE WHEN contains(lastUpdate, '.') THEN lastUpdate ELSE lastUpdate || '.' END, 26, '0'),
                                '%Y-%m-%dT%H:%M:%S.%f') END AS lu
  FROM index_documents
  WHERE bikeNum IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bikeNum
                               ORDER BY dp DESC NULLS LAST, lu DESC NULLS LAST, ingest_ts DESC, doc_id DESC) AS rn
  FROM parsed
)
SELECT bikeNum, doc_id, index_name, ingest_ts, battery, location, address, datePosition, lastUpdate
FROM ranked
WHERE rn = 1
