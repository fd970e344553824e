-- Commits whose batch id is below the previous commit's.
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
l AS (SELECT *, lag(batch_id) OVER w AS previous_batch_id,
             lag(processed_offset) OVER w AS previous_offset
      FROM d WINDOW w AS (PARTITION BY consumer, topic, "partition"
                          ORDER BY committed_at, batch_id, processed_offset))
SELECT consumer, topic, "partition", committed_at, batch_id, previous_batch_id,
       processed_offset, previous_offset
FROM l WHERE batch_id < previous_batch_id
