-- Per consumer and topic: backlog, the most lagging partition and counts by state.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
              ORDER BY committed_at DESC, processed_offset DESC, batch_id DESC) AS rn
      FROM offset_ledger),
m AS (SELECT consumer, topic, "partition", processed_offset FROM r WHERE rn = 1),
p AS (
  SELECT c.consumer, b.topic, b."partition", b.earliest_offset, b.end_offset,
         coalesce(m.processed_offset + 1, b.end_offset) AS nxt
  FROM c CROSS JOIN b
  LEFT JOIN m ON m.consumer = c.consumer AND m.topic = b.topic AND m."partition" = b."partition"),
k AS (
  SELECT *, coalesce(end_offset - nxt, 0) AS lag,
    CASE WHEN end_offset IS NOT NULL AND nxt > end_offset THEN 'past_end'
         WHEN earliest_offset IS NOT NULL AND nxt < earliest_offset THEN 'behind_retention'
         WHEN earliest_offset IS NULL AND end_offset IS NULL THEN 'unknown_bounds'
         ELSE 'ok' END AS reason
  FROM p)
SELECT consumer, topic, count(*) AS partitions,
       coalesce(sum(lag) FILTER (WHERE lag > 0), 0) AS total_lag,
       max(lag) FILTER (WHERE lag > 0) AS max_lag,
       arg_min("partition", (-lag, "partition")) FILTER (WHERE lag > 0) AS max_lag_partition,
       count(*) FILTER (WHERE lag > 0) AS behind,
       count(*) FILTER (WHERE reason = 'past_end') AS past_end,
       count(*) FILTER (WHERE reason = 'behind_retention') AS behind_retention,
       count(*) FILTER (WHERE reason = 'unknown_bounds') AS unknown
FROM k GROUP BY consumer, topic
