-- Greatest offset per arrival batch and partition, as commits of consumer 'meter'.
SELECT 'meter' AS consumer, topic, "partition", max("offset") AS processed_offset,
       epoch_us("timestamp") // 300000000 AS batch_id
FROM usage_log GROUP BY ALL
