-- Valid reports, docked reports, position span and battery range per bike.
SELECT bikeNum, count(*) AS n_reports, count(*) FILTER (WHERE bikeInStation = 1) AS n_docked,
       min(datePosition) AS first_position, max(datePosition) AS last_position,
       min(battery) AS min_battery, max(battery) AS max_battery
FROM typed WHERE bikeNum IS NOT NULL GROUP BY bikeNum
