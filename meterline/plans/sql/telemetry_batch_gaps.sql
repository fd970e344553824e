-- Runs of unreported batch ids and ids reported more than once.
WITH c AS (SELECT consumer, batch_id, count(*) AS n FROM batch_telemetry GROUP BY ALL),
l AS (SELECT *, lag(batch_id) OVER (PARTITION BY consumer ORDER BY batch_id) AS prev FROM c)
SELECT consumer, 'missing' AS kind, prev + 1 AS first_batch_id, batch_id - 1 AS last_batch_id,
       batch_id - prev - 1 AS "rows"
FROM l WHERE batch_id - prev > 1
UNION ALL
SELECT consumer, 'repeated', batch_id, batch_id, n FROM c WHERE n > 1
