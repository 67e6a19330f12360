-- Received, accepted, sent and rejected-by-code counts of both paths.
SELECT 'document' AS path, count(*) AS received, count(*) FILTER (WHERE document_error IS NULL) AS accepted,
       count(*) FILTER (WHERE document_error IS NULL) AS sent,
       count(*) FILTER (WHERE document_error = 'malformed') AS malformed,
       count(*) FILTER (WHERE document_error = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE document_error = 'bad_coordinates') AS bad_coordinates,
       count(*) FILTER (WHERE document_error = 'bad_timestamp') AS bad_timestamp
FROM coded
UNION ALL
SELECT 'typed', count(*), count(*) FILTER (WHERE typed_error IS NULL), count(*) FILTER (WHERE typed_error IS NULL),
       count(*) FILTER (WHERE typed_error = 'malformed'), count(*) FILTER (WHERE typed_error = 'missing_field'),
       count(*) FILTER (WHERE typed_error = 'bad_coordinates'), count(*) FILTER (WHERE typed_error = 'bad_timestamp')
FROM coded
