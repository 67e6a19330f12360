-- The ten bikes with the most valid reports, ties by name.
, counts AS (SELECT bikeNum, count(*) AS n_reports FROM typed WHERE bikeNum IS NOT NULL GROUP BY bikeNum)
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, bikeNum) AS INTEGER) AS rank, bikeNum, n_reports
FROM counts ORDER BY n_reports DESC, bikeNum LIMIT 10
