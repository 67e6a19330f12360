-- Size of each daily index.
SELECT index_name,
       count(*) AS docs,
       count(*) FILTER (WHERE list_contains(tags, '_jsonparsefailure')) AS failures,
       count(DISTINCT bikeNum) AS bikes,
       min(ingest_ts) AS first_ingest,
       max(ingest_ts) AS last_ingest
FROM index_documents
GROUP BY index_name
