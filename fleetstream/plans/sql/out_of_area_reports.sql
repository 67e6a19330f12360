-- Valid reports outside the box lon -3.9..-3.5, lat 40.3..40.6, with swapped pairs flagged.
SELECT "partition", "offset", bikeNum, coordX, coordY,
       coordY BETWEEN -3.9 AND -3.5 AND coordX BETWEEN 40.3 AND 40.6 AS swapped
FROM typed
WHERE isnan(coordX) OR isnan(coordY) OR NOT (coordX BETWEEN -3.9 AND -3.5 AND coordY BETWEEN 40.3 AND 40.6)
