-- Log rows of consumer 'meter' above the processed guard of their partition.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition"
              ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn
      FROM offset_ledger WHERE consumer = 'meter'),
m AS (SELECT topic, "partition", processed_offset FROM r WHERE rn = 1),
has AS (SELECT count(*) > 0 AS yes FROM m),
p AS (SELECT b.topic, b."partition", b.earliest_offset, b.end_offset,
             coalesce(m.processed_offset + 1, b.end_offset) AS nxt
      FROM b LEFT JOIN m ON m.topic = b.topic AND m."partition" = b."partition"
      WHERE (SELECT yes FROM has)),
g AS (
  SELECT topic, "partition",
    CASE WHEN end_offset IS NOT NULL AND nxt > end_offset THEN end_offset
         WHEN earliest_offset IS NOT NULL AND nxt < earliest_offset THEN earliest_offset
         ELSE nxt END - 1 AS guard
  FROM p
  UNION ALL
  SELECT m.topic, m."partition", m.processed_offset FROM m
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.topic = m.topic AND b."partition" = m."partition"))
SELECT u.* FROM usage_log u LEFT JOIN g ON g.topic = u.topic AND g."partition" = u."partition"
WHERE g.guard IS NULL OR u."offset" > g.guard
