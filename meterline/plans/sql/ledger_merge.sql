-- Last write per consumer partition (ties: greater offset, then batch), with the commit count.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
            ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY consumer, topic, "partition") AS commits
  FROM offset_ledger)
SELECT consumer, topic, "partition", processed_offset, batch_id, committed_at, commits
FROM r WHERE rn = 1
