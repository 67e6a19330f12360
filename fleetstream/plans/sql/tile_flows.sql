-- Moves between zoom-14 tiles over consecutive reports of a bike within one report-clock day.
, tiled AS (SELECT *, CAST(datePosition AS DATE) AS day, CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((coordX + 180) / 360 * 16384), 0), 16383) AS INTEGER) END AS x,
         CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(coordY, -85.0511), 85.0511)))
                                                   + 1 / cos(radians(least(greatest(coordY, -85.0511), 85.0511)))) / pi()) / 2 * 16384), 0), 16383) AS INTEGER) END AS y FROM typed WHERE bikeNum IS NOT NULL),
  pairs AS (
    SELECT *, lag(x) OVER w AS from_x, lag(y) OVER w AS from_y, lag(bikeNum) OVER w AS had_prev
    FROM tiled
    WINDOW w AS (PARTITION BY bikeNum, day ORDER BY datePosition, lastUpdate, "offset", "partition"))
SELECT day, 14 AS zoom, from_x, from_y, x AS to_x, y AS to_y, count(*) AS n_moves, count(DISTINCT bikeNum) AS n_bikes
FROM pairs
WHERE had_prev IS NOT NULL AND from_x IS NOT NULL AND x IS NOT NULL AND (from_x <> x OR from_y <> y)
GROUP BY day, from_x, from_y, x, y
