-- Raw reports the typed path rejects, with code and original body.
SELECT "partition", "offset", "timestamp", typed_error AS error, value FROM coded WHERE typed_error IS NOT NULL
