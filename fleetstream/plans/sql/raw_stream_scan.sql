-- Every stored record of the raw topic, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM raw_reports
