-- The ledger after adding consumer 'meter' commits of each batch's greatest offsets,
-- stamped 2026-03-06T00:00:00Z plus the batch id in microseconds; last write wins.
WITH n AS (
  SELECT 'meter' AS consumer, topic, "partition", max("offset") AS processed_offset,
         epoch_us("timestamp") // 300000000 AS batch_id
  FROM usage_log GROUP BY ALL),
u AS (
  SELECT consumer, topic, "partition", processed_offset, batch_id, committed_at FROM offset_ledger
  UNION ALL
  SELECT consumer, topic, "partition", processed_offset, batch_id,
         TIMESTAMPTZ '2026-03-06 00:00:00+00' + to_microseconds(batch_id)
  FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
            ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY consumer, topic, "partition") AS commits
      FROM u)
SELECT consumer, topic, "partition", processed_offset, batch_id, committed_at, commits
FROM r WHERE rn = 1
