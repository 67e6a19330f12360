-- Raw reports the document path rejects, with code and original body.
SELECT "partition", "offset", "timestamp", document_error AS error, value FROM coded WHERE document_error IS NOT NULL
