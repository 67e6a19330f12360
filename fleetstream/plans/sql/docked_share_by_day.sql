-- Share of valid reports per UTC day sent by docked bikes.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_reports,
       count(*) FILTER (WHERE bikeInStation = 1) AS n_docked,
       count(*) FILTER (WHERE bikeInStation = 1) / count(*) AS docked_share
FROM typed GROUP BY 1
