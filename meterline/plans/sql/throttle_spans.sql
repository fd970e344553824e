-- Runs of consecutive throttled batches (limit 3) per receiver.
WITH t AS (SELECT DISTINCT * FROM batch_telemetry),
e AS (
  SELECT consumer, batch_id, submitted_ms AS t_ms, 1 AS ord, 1 AS delta FROM t
  UNION ALL
  SELECT consumer, batch_id, submitted_ms + scheduling_delay_ms + processing_delay_ms, 0, -1 FROM t),
d AS (SELECT *, sum(delta) OVER (PARTITION BY consumer ORDER BY t_ms, ord, batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM e),
b AS (SELECT t.consumer, t.batch_id, t.submitted_ms,
             t.submitted_ms + t.scheduling_delay_ms + t.processing_delay_ms AS completed_ms,
             d.depth > 3 AS throttled
      FROM t JOIN d ON d.consumer = t.consumer AND d.batch_id = t.batch_id AND d.delta = 1),
g AS (SELECT *, row_number() OVER (PARTITION BY consumer ORDER BY batch_id)
              - row_number() OVER (PARTITION BY consumer, throttled ORDER BY batch_id) AS grp
      FROM b)
SELECT consumer, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batches, arg_min(submitted_ms, batch_id) AS start_ms,
       arg_max(completed_ms, batch_id) AS end_ms
FROM g WHERE throttled GROUP BY consumer, grp
