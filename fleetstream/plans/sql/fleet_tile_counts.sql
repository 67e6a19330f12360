-- Current bikes, docked bikes and mean battery per zoom-14 tile.
, tiled AS (SELECT *, CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((coordX + 180) / 360 * 16384), 0), 16383) AS INTEGER) END AS x,
         CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(coordY, -85.0511), 85.0511)))
                                                   + 1 / cos(radians(least(greatest(coordY, -85.0511), 85.0511)))) / pi()) / 2 * 16384), 0), 16383) AS INTEGER) END AS y FROM current)
SELECT 14 AS zoom, x, y, count(*) AS n_bikes, count(*) FILTER (WHERE bikeInStation = 1) AS n_docked, avg(battery) AS mean_battery
FROM tiled WHERE x IS NOT NULL GROUP BY x, y
