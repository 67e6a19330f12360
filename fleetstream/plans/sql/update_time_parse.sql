-- The strictly parsed update time of every report that is a JSON object.
SELECT "partition", "offset", update_time FROM coded WHERE NOT malformed
