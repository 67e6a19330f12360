-- Current bikes whose battery is below 20, with their zoom-14 tile.
SELECT bikeNum, battery, bikeInStation, coordX, coordY, 14 AS zoom,
       CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((coordX + 180) / 360 * 16384), 0), 16383) AS INTEGER) END AS x,
         CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(coordY, -85.0511), 85.0511)))
                                                   + 1 / cos(radians(least(greatest(coordY, -85.0511), 85.0511)))) / pi()) / 2 * 16384), 0), 16383) AS INTEGER) END AS y,
       datePosition
FROM current WHERE battery < 20
