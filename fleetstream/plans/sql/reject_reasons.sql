-- Rejected reports per UTC day, path and code, with their share of the day's records.
, per_day AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, document_error, typed_error FROM coded),
  totals AS (SELECT day, count(*) AS total FROM per_day GROUP BY day),
  codes AS (SELECT day, 'document' AS path, document_error AS error FROM per_day WHERE document_error IS NOT NULL
            UNION ALL SELECT day, 'typed', typed_error FROM per_day WHERE typed_error IS NOT NULL)
SELECT c.day, c.path, c.error, count(*) AS n, count(*) / max(t.total) AS share
FROM codes c JOIN totals t USING (day) GROUP BY c.day, c.path, c.error
