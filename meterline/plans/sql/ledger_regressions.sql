-- Commits whose processed offset is below the previous commit's.
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
l AS (SELECT *, lag(processed_offset) OVER (PARTITION BY consumer, topic, "partition"
              ORDER BY committed_at, processed_offset, batch_id) AS previous_offset
      FROM d)
SELECT consumer, topic, "partition", committed_at, processed_offset, previous_offset,
       previous_offset - processed_offset AS "drop"
FROM l WHERE processed_offset < previous_offset
