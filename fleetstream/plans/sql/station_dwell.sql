-- Docked spans per bike: runs of consecutive reports with bikeInStation = 1.
, ordered AS (
  SELECT *, lag(bikeInStation) OVER (PARTITION BY bikeNum ORDER BY datePosition, lastUpdate, "offset", "partition") AS prev_station,
         row_number() OVER (PARTITION BY bikeNum ORDER BY datePosition, lastUpdate, "offset", "partition") AS rn
  FROM typed WHERE bikeNum IS NOT NULL
), runs AS (
  SELECT *, sum(CASE WHEN bikeInStation = 1 AND coalesce(prev_station, 0) <> 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY bikeNum ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM ordered
)
SELECT bikeNum, min(datePosition) AS dock_start, max(datePosition) AS dock_end, count(*) AS n_reports,
       arg_min(coordX, rn) AS coordX, arg_min(coordY, rn) AS coordY
FROM runs WHERE bikeInStation = 1 GROUP BY bikeNum, span_no
