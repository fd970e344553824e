-- Trigger of a 500-per-partition capped read that takes each distinct record.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM usage_log)
SELECT topic, "partition", "offset",
       (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 500 AS "trigger"
FROM d
