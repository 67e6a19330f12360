-- Documents and distinct bikes per zoom-14 web map tile of the stored geo point.
WITH pts AS (
  SELECT bikeNum, location.lon AS lon, location.lat AS lat,
         radians(least(greatest(location.lat, -85.0511), 85.0511)) AS p
  FROM index_documents
  WHERE location IS NOT NULL
    AND location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90
    AND NOT isnan(location.lon) AND NOT isnan(location.lat)
), tiled AS (
  SELECT bikeNum,
         CAST(least(greatest(floor((lon + 180) / 360 * 16384), 0), 16383) AS INTEGER) AS x,
         CAST(least(greatest(floor((1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 16384), 0), 16383) AS INTEGER) AS y
  FROM pts
)
SELECT 14 AS zoom, x, y, count(*) AS n, count(DISTINCT bikeNum) AS n_bikes
FROM tiled
GROUP BY x, y
