-- Distinct records per arrival batch and partition against 500/s and 50/s over 300 s.
WITH d AS (
  SELECT DISTINCT epoch_us("timestamp") // 300000000 AS batch_id, topic, "partition", "offset"
  FROM usage_log),
c AS (SELECT batch_id, topic, "partition", count(*) AS records FROM d GROUP BY ALL)
SELECT batch_id, topic, "partition", records, 150000 AS ceiling,
       records > 150000 AS over_ceiling, records > 15000 AS over_throttled
FROM c
