-- Delay values at rank ceil(q * n) per receiver, over distinct batches.
WITH t AS (SELECT DISTINCT * FROM batch_telemetry),
p AS (SELECT consumer, processing_delay_ms AS v,
             row_number() OVER (PARTITION BY consumer ORDER BY processing_delay_ms) AS rk,
             count(*) OVER (PARTITION BY consumer) AS n FROM t),
s AS (SELECT consumer, scheduling_delay_ms AS v,
             row_number() OVER (PARTITION BY consumer ORDER BY scheduling_delay_ms) AS rk
      FROM t)
SELECT p.consumer, max(p.n) AS batches,
       max(CASE WHEN p.rk = ceil(0.5 * p.n) THEN p.v END) AS processing_p50,
       max(CASE WHEN p.rk = ceil(0.95 * p.n) THEN p.v END) AS processing_p95,
       max(CASE WHEN p.rk = ceil(0.99 * p.n) THEN p.v END) AS processing_p99,
       (SELECT v FROM s WHERE s.consumer = p.consumer AND s.rk = ceil(0.5 * max(p.n))) AS scheduling_p50,
       (SELECT v FROM s WHERE s.consumer = p.consumer AND s.rk = ceil(0.95 * max(p.n))) AS scheduling_p95,
       (SELECT v FROM s WHERE s.consumer = p.consumer AND s.rk = ceil(0.99 * max(p.n))) AS scheduling_p99
FROM p GROUP BY p.consumer
