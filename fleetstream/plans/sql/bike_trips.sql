-- Runs of undocked reports between two docked ones of the same bike.
, ordered AS (
  SELECT *, row_number() OVER bike AS n,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(coordY - lag(coordY) OVER bike) / 2), 2)
           + cos(radians(lag(coordY) OVER bike)) * cos(radians(coordY)) * pow(sin(radians(coordX - lag(coordX) OVER bike) / 2), 2)))) AS step
  FROM typed WHERE bikeNum IS NOT NULL
  WINDOW bike AS (PARTITION BY bikeNum ORDER BY datePosition, lastUpdate, "offset", "partition")
), docked AS (
  SELECT *, lead(n) OVER bike AS end_n, lead(datePosition) OVER bike AS end_time, lead(coordX) OVER bike AS end_x, lead(coordY) OVER bike AS end_y
  FROM ordered WHERE bikeInStation = 1
  WINDOW bike AS (PARTITION BY bikeNum ORDER BY n)
)
SELECT d.bikeNum, d."partition" AS start_partition, d."offset" AS start_offset, d.datePosition AS start_time, d.end_time,
       d.coordX AS start_x, d.coordY AS start_y, d.end_x, d.end_y, d.end_n - d.n - 1 AS n_reports, sum(o.step) AS meters
FROM docked d JOIN ordered o ON o.bikeNum = d.bikeNum AND o.n > d.n AND o.n <= d.end_n
WHERE d.end_n > d.n + 1
GROUP BY ALL
