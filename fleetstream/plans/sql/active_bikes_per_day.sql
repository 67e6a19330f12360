-- Distinct bikes and valid reports per UTC day of broker time.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT bikeNum) AS n_bikes, count(*) AS n_reports
FROM typed GROUP BY 1
