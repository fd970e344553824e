-- Least offset, one past the greatest, and distinct offsets per arrival batch and partition.
WITH d AS (
  SELECT DISTINCT epoch_us("timestamp") // 300000000 AS batch_id, topic, "partition", "offset"
  FROM usage_log)
SELECT batch_id, topic, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(*) AS records
FROM d GROUP BY batch_id, topic, "partition"
