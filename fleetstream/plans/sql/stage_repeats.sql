-- Repeated stage bodies per daily index of their first copy.
WITH ranked AS (
  SELECT value, "timestamp",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM stage_messages
  WHERE value IS NOT NULL
)
SELECT 'fleet-data-' || strftime(timezone('UTC', "timestamp"), '%Y.%m.%d') AS index_name,
       count(*) AS repeated_bodies,
       sum(copies - 1) AS extra_copies
FROM ranked
WHERE rn = 1 AND copies >= 2
GROUP BY 1
