-- Resume positions clamped into [earliest_offset, end_offset], with the reason.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
              ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn
      FROM offset_ledger),
m AS (SELECT consumer, topic, "partition", processed_offset FROM r WHERE rn = 1),
p AS (
  SELECT c.consumer, b.topic, b."partition", b.earliest_offset, b.end_offset,
         coalesce(m.processed_offset + 1, b.end_offset) AS next_offset
  FROM c CROSS JOIN b
  LEFT JOIN m ON m.consumer = c.consumer AND m.topic = b.topic AND m."partition" = b."partition"),
k AS (
  SELECT *,
    CASE WHEN end_offset IS NOT NULL AND next_offset > end_offset THEN end_offset
         WHEN earliest_offset IS NOT NULL AND next_offset < earliest_offset THEN earliest_offset
         ELSE next_offset END AS clamped_offset,
    CASE WHEN end_offset IS NOT NULL AND next_offset > end_offset THEN 'past_end'
         WHEN earliest_offset IS NOT NULL AND next_offset < earliest_offset THEN 'behind_retention'
         WHEN earliest_offset IS NULL AND end_offset IS NULL THEN 'unknown_bounds'
         ELSE 'ok' END AS reason
  FROM p)
SELECT consumer, topic, "partition", next_offset, clamped_offset, reason,
       clamped_offset - 1 AS replay_guard
FROM k
