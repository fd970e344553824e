-- Records consumer 'meter' receives on resuming (from_start false): at or after the
-- clamped start of their partition, no tombstones, one row per offset.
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
s AS (SELECT topic, "partition",
        CASE WHEN end_offset IS NOT NULL AND nxt > end_offset THEN end_offset
             WHEN earliest_offset IS NOT NULL AND nxt < earliest_offset THEN earliest_offset
             ELSE nxt END AS start_offset
      FROM p),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM usage_log WHERE value IS NOT NULL)
SELECT 'meter' AS consumer, d.topic, d."partition", d."offset", d.key, d.value AS payload,
       d."timestamp", d.headers
FROM d LEFT JOIN s ON s.topic = d.topic AND s."partition" = d."partition"
WHERE s.start_offset IS NULL OR d."offset" >= s.start_offset
