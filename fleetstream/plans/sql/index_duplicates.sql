-- Documents stored more than once with equal content (null equal to null).
WITH docs AS (
  SELECT *, dense_rank() OVER (ORDER BY bikeNum, battery, location.lat, location.lon, location IS NULL,
                                        coordX, coordY, address, datePosition, lastUpdate) AS grp
  FROM index_documents
  WHERE tags IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY ingest_ts, doc_id) AS rn,
         count(*) OVER (PARTITION BY grp) AS copies
  FROM docs
)
SELECT max(doc_id) FILTER (WHERE rn = 1) AS keep_id,
       list_sort(list(doc_id) FILTER (WHERE rn > 1)) AS drop_ids,
       max(copies) AS copies,
       max(bikeNum) FILTER (WHERE rn = 1) AS bikeNum
FROM ranked
WHERE copies >= 2
GROUP BY grp
