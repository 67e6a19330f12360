-- The strictly parsed position time of every report that is a JSON object.
SELECT "partition", "offset", position_time FROM coded WHERE NOT malformed
