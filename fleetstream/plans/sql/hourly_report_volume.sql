-- Messages per UTC hour of broker time, null bodies and what each path accepts.
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_bodies,
       count(*) FILTER (WHERE document_error IS NULL) AS document_ok, count(*) FILTER (WHERE typed_error IS NULL) AS typed_ok
FROM coded GROUP BY 1
