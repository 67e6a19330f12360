-- Stage records whose body is not one JSON object.
SELECT "partition", "offset", "timestamp", decode(key) AS key_text,
       CAST(octet_length(value) AS INTEGER) AS n_bytes,
       CASE WHEN value IS NOT NULL THEN utf8_ok END AS utf8_valid
FROM stage_docs WHERE parse_failure
