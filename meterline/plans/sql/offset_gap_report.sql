-- Runs of offsets missing between consecutive landed offsets of a partition.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM usage_log),
l AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM d)
SELECT topic, "partition", prev + 1 AS from_offset, "offset" AS until_offset,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
