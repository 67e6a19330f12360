-- Raw bodies found at two or more offsets, byte for byte.
WITH ranked AS (
  SELECT value, "timestamp", "partition", "offset",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies,
         min("timestamp") OVER (PARTITION BY value) AS first_ts,
         max("timestamp") OVER (PARTITION BY value) AS last_ts
  FROM raw_reports
  WHERE value IS NOT NULL
)
SELECT value, copies, first_ts, last_ts, "partition" AS first_partition, "offset" AS first_offset
FROM ranked
WHERE rn = 1 AND copies >= 2
