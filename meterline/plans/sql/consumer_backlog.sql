-- Queue depth after each batch's submission and completion (limit 3).
WITH t AS (SELECT DISTINCT * FROM batch_telemetry),
e AS (
  SELECT consumer, batch_id, submitted_ms AS t_ms, 1 AS ord, 1 AS delta,
         submitted_ms + scheduling_delay_ms + processing_delay_ms AS completed_ms FROM t
  UNION ALL
  SELECT consumer, batch_id, submitted_ms + scheduling_delay_ms + processing_delay_ms, 0, -1,
         submitted_ms + scheduling_delay_ms + processing_delay_ms FROM t),
d AS (SELECT *, sum(delta) OVER (PARTITION BY consumer ORDER BY t_ms, ord, batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM e)
SELECT consumer, batch_id, max(completed_ms) AS completed_ms,
       max(CASE WHEN delta = 1 THEN depth END) AS depth_at_submit,
       max(CASE WHEN delta = -1 THEN depth END) AS depth_at_completion,
       max(CASE WHEN delta = 1 THEN depth END) > 3 AS throttled
FROM d GROUP BY consumer, batch_id
