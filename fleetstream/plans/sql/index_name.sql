-- Daily index name from the UTC day of the broker timestamp.
SELECT "partition", "offset",
       'fleet-data-' || strftime(timezone('UTC', "timestamp"), '%Y.%m.%d') AS index_name
FROM stage_messages
