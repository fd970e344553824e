-- End offset minus next offset per consumer partition, 0 when either is unknown.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
              ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn
      FROM offset_ledger),
m AS (SELECT consumer, topic, "partition", processed_offset FROM r WHERE rn = 1),
p AS (
  SELECT c.consumer, b.topic, b."partition", b.end_offset,
         coalesce(m.processed_offset + 1, b.end_offset) AS next_offset
  FROM c CROSS JOIN b
  LEFT JOIN m ON m.consumer = c.consumer AND m.topic = b.topic AND m."partition" = b."partition")
SELECT consumer, topic, "partition", next_offset, end_offset,
       coalesce(end_offset - next_offset, 0) AS lag
FROM p
