-- Advised poll size per batch (kp 1, ki 0, kd 0, fill 1000 ms, polls 50..500) and
-- whether it applies (depth at completion at most 3).
WITH t AS (SELECT DISTINCT * FROM batch_telemetry),
c AS (SELECT *, submitted_ms + scheduling_delay_ms + processing_delay_ms AS completed_ms,
             CAST(poll_size AS DOUBLE) / 1000.0 * 1000.0 AS fixed FROM t),
a AS (SELECT *, CASE WHEN processing_delay_ms > 0
                     THEN fixed * CAST(batch_interval_ms AS DOUBLE) / CAST(processing_delay_ms AS DOUBLE)
                     ELSE fixed END AS actual FROM c),
e AS (SELECT *, fixed - actual AS err,
             CAST(scheduling_delay_ms AS DOUBLE) * actual / CAST(batch_interval_ms AS DOUBLE) AS hist,
             row_number() OVER w AS n, lag(fixed - actual) OVER w AS prev_err,
             lag(completed_ms) OVER w AS prev_done
      FROM a WINDOW w AS (PARTITION BY consumer ORDER BY batch_id)),
r AS (SELECT *, CASE WHEN completed_ms - prev_done > 0
                     THEN (err - prev_err) / CAST(completed_ms - prev_done AS DOUBLE)
                     ELSE 0.0 END AS diff FROM e),
v AS (SELECT consumer, batch_id,
             CASE WHEN n = 1 THEN NULL WHEN n = 2 THEN 500
                  ELSE least(greatest(CAST(trunc(fixed - 1.0 * err - 0.0 * hist - 0.0 * diff) AS BIGINT), 50), 500)
             END AS advised FROM r),
ev AS (
  SELECT consumer, batch_id, submitted_ms AS t_ms, 1 AS ord, 1 AS delta FROM t
  UNION ALL
  SELECT consumer, batch_id, submitted_ms + scheduling_delay_ms + processing_delay_ms, 0, -1 FROM t),
d AS (SELECT *, sum(delta) OVER (PARTITION BY consumer ORDER BY t_ms, ord, batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM ev)
SELECT v.consumer, v.batch_id, v.advised,
       v.advised IS NOT NULL AND d.depth <= 3 AS applied
FROM v JOIN d ON d.consumer = v.consumer AND d.batch_id = v.batch_id AND d.delta = -1
