-- The geo point {lat, lon} of every report that is a JSON object.
SELECT "partition", "offset",
       CASE WHEN coordX IS NOT NULL AND coordY IS NOT NULL THEN {'lat': coordY, 'lon': coordX} END AS location
FROM coded WHERE NOT malformed
