-- Records equal in key, value and headers to the record at the next lower
-- offset present, with the first offset of their chain of equal records.
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, headers
  FROM usage_log),
l AS (
  SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag(headers) OVER w AS ph,
         lag("offset") OVER w AS po
  FROM d WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
f AS (
  SELECT *, (value IS NOT NULL AND po IS NOT NULL AND key IS NOT DISTINCT FROM pk
             AND value IS NOT DISTINCT FROM pv AND headers IS NOT DISTINCT FROM ph) AS retry
  FROM l),
c AS (
  SELECT *, max(CASE WHEN NOT retry THEN "offset" END) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_offset
  FROM f)
SELECT topic, "partition", "offset", original_offset FROM c WHERE retry
