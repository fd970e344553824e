-- Per receiver: batches, deepest queue at submission, throttled and overrun batches,
-- mean processing time, last applied and least advised poll size.
WITH t AS (SELECT DISTINCT * FROM batch_telemetry),
c AS (SELECT *, submitted_ms + scheduling_delay_ms + processing_delay_ms AS completed_ms,
             CAST(poll_size AS DOUBLE) / 1000.0 * 1000.0 AS fixed FROM t),
a AS (SELECT *, CASE WHEN processing_delay_ms > 0
                     THEN fixed * CAST(batch_interval_ms AS DOUBLE) / CAST(processing_delay_ms AS DOUBLE)
                     ELSE fixed END AS actual FROM c),
e AS (SELECT *, fixed - actual AS err, row_number() OVER w AS n,
             lag(fixed - actual) OVER w AS prev_err, lag(completed_ms) OVER w AS prev_done
      FROM a WINDOW w AS (PARTITION BY consumer ORDER BY batch_id)),
v AS (SELECT consumer, batch_id, processing_delay_ms, batch_interval_ms,
             CASE WHEN n = 1 THEN NULL WHEN n = 2 THEN 500
                  ELSE least(greatest(CAST(trunc(fixed - 1.0 * err) AS BIGINT), 50), 500)
             END AS advised FROM e),
ev AS (
  SELECT consumer, batch_id, submitted_ms AS t_ms, 1 AS ord, 1 AS delta FROM t
  UNION ALL
  SELECT consumer, batch_id, submitted_ms + scheduling_delay_ms + processing_delay_ms, 0, -1 FROM t),
d AS (SELECT *, sum(delta) OVER (PARTITION BY consumer ORDER BY t_ms, ord, batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM ev),
per AS (
  SELECT v.*, s.depth AS depth_at_submit, f.depth AS depth_at_completion,
         v.advised IS NOT NULL AND f.depth <= 3 AS applied
  FROM v
  JOIN d s ON s.consumer = v.consumer AND s.batch_id = v.batch_id AND s.delta = 1
  JOIN d f ON f.consumer = v.consumer AND f.batch_id = v.batch_id AND f.delta = -1)
SELECT consumer, count(DISTINCT batch_id) AS batches, max(depth_at_submit) AS max_depth,
       count(*) FILTER (WHERE depth_at_submit > 3) AS throttled_batches,
       count(*) FILTER (WHERE processing_delay_ms > batch_interval_ms) AS overrun_batches,
       avg(CAST(processing_delay_ms AS DOUBLE)) AS mean_processing_ms,
       arg_max(advised, batch_id) FILTER (WHERE applied) AS last_applied_poll,
       min(advised) AS min_advised
FROM per GROUP BY consumer
