-- Current bikes per tile at every zoom from 0 to 20, from the zoom-20 tile shifted right.
, tiled AS (SELECT *, CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((coordX + 180) / 360 * 1048576), 0), 1048575) AS INTEGER) END AS x,
         CASE WHEN coordX BETWEEN -180 AND 180 AND coordY BETWEEN -90 AND 90 AND NOT isnan(coordX) AND NOT isnan(coordY)
              THEN CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(coordY, -85.0511), 85.0511)))
                                                   + 1 / cos(radians(least(greatest(coordY, -85.0511), 85.0511)))) / pi()) / 2 * 1048576), 0), 1048575) AS INTEGER) END AS y FROM current), zooms AS (SELECT range AS zoom FROM range(0, 21))
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(x >> (20 - zoom) AS INTEGER) AS x, CAST(y >> (20 - zoom) AS INTEGER) AS y, count(*) AS n
FROM tiled, zooms WHERE x IS NOT NULL GROUP BY 1, 2, 3
