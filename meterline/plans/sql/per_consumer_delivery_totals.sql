-- What each ledger consumer would receive on resuming, per topic of the bounds.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
              ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn
      FROM offset_ledger),
m AS (SELECT consumer, topic, "partition", processed_offset FROM r WHERE rn = 1),
p AS (SELECT c.consumer, b.topic, b."partition", b.earliest_offset, b.end_offset,
             coalesce(m.processed_offset + 1, b.end_offset) AS nxt
      FROM c CROSS JOIN b
      LEFT JOIN m ON m.consumer = c.consumer AND m.topic = b.topic AND m."partition" = b."partition"),
s AS (SELECT consumer, topic, "partition",
        CASE WHEN end_offset IS NOT NULL AND nxt > end_offset THEN end_offset
             WHEN earliest_offset IS NOT NULL AND nxt < earliest_offset THEN earliest_offset
             ELSE nxt END AS start_offset
      FROM p),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
         FROM usage_log WHERE value IS NOT NULL),
d AS (SELECT c.consumer, x.* FROM c CROSS JOIN recs x
      LEFT JOIN s ON s.consumer = c.consumer AND s.topic = x.topic AND s."partition" = x."partition"
      WHERE s.start_offset IS NULL OR x."offset" >= s.start_offset),
agg AS (SELECT consumer, topic, count(*) AS records, count(DISTINCT "partition") AS partitions,
               min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
        FROM d GROUP BY consumer, topic),
tp AS (SELECT c.consumer, t.topic FROM c CROSS JOIN (SELECT DISTINCT topic FROM log_bounds) t)
SELECT tp.consumer, tp.topic, coalesce(agg.records, 0) AS records,
       coalesce(agg.partitions, 0) AS partitions, agg.first_arrival, agg.last_arrival
FROM tp LEFT JOIN agg ON agg.consumer = tp.consumer AND agg.topic = tp.topic
