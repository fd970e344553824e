-- The least-offset record of each partition in each arrival batch.
WITH b AS (
  SELECT *, epoch_us("timestamp") // 300000000 AS batch_id,
         row_number() OVER (PARTITION BY epoch_us("timestamp") // 300000000, topic, "partition"
                            ORDER BY "offset") AS rn
  FROM usage_log)
SELECT batch_id, topic, "partition", "offset", key, value, "timestamp" FROM b WHERE rn = 1
