-- Longitude and latitude of every report that is a JSON object.
SELECT "partition", "offset", coordX, coordY FROM coded WHERE NOT malformed
