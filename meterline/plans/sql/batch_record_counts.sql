-- Records with a value per arrival batch.
SELECT epoch_us("timestamp") // 300000000 AS batch_id, count(*) AS records
FROM usage_log WHERE value IS NOT NULL GROUP BY 1
