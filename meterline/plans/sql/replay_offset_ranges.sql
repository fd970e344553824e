-- The distinct records of each requested range, once per request.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM usage_log)
SELECT r.request_id, d.topic, d."partition", d."offset", d.key, d.value, d."timestamp", d.headers
FROM replay_requests r JOIN d
  ON d.topic = r.topic AND d."partition" = r."partition" AND d."offset" >= r.from_offset
 AND (r.until_offset IS NULL OR d."offset" < r.until_offset)
