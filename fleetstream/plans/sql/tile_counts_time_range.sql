-- Typed records and distinct bikes per zoom-14 tile for positions in [2026-01-12, 2026-01-19).
, tiled AS (SELECT *, CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((coordX + 180) / 360 * 16384), 0), 16383) AS INTEGER) END AS x,
         CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(coordY, -85.0511), 85.0511)))
                                                   + 1 / cos(radians(least(greatest(coordY, -85.0511), 85.0511)))) / pi()) / 2 * 16384), 0), 16383) AS INTEGER) END AS y FROM typed
            WHERE datePosition >= TIMESTAMP '2026-01-12 00:00:00' AND datePosition < TIMESTAMP '2026-01-19 00:00:00')
SELECT 14 AS zoom, x, y, count(*) AS n_reports, count(DISTINCT bikeNum) AS n_bikes FROM tiled WHERE x IS NOT NULL GROUP BY x, y
