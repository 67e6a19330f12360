-- The error code of each raw report on both paths.
SELECT "partition", "offset", document_error, typed_error FROM coded
