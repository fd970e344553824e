-- Status and servable range of each replay request.
WITH b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", earliest_offset, end_offset
           FROM log_bounds),
j AS (
  SELECT r.*, b.earliest_offset, b.end_offset, b.topic IS NOT NULL AS known,
         coalesce(r.until_offset, b.end_offset) AS u
  FROM replay_requests r LEFT JOIN b ON b.topic = r.topic AND b."partition" = r."partition"),
s AS (
  SELECT *,
    CASE WHEN NOT known THEN 'unknown_partition'
         WHEN until_offset < from_offset THEN 'reversed'
         WHEN until_offset = from_offset THEN 'empty'
         WHEN earliest_offset IS NULL OR end_offset IS NULL THEN 'unknown_bounds'
         WHEN u <= earliest_offset OR from_offset >= end_offset THEN 'out_of_range'
         WHEN from_offset < earliest_offset OR u > end_offset THEN 'clipped'
         ELSE 'ok' END AS status,
    min(request_id) OVER (PARTITION BY topic, "partition", from_offset, until_offset) AS first_id
  FROM j)
SELECT request_id, status,
       CASE WHEN status IN ('ok', 'clipped') THEN greatest(from_offset, earliest_offset) END AS served_from,
       CASE WHEN status IN ('ok', 'clipped') THEN least(u, end_offset) END AS served_until,
       CASE WHEN first_id < request_id THEN first_id END AS duplicate_of
FROM s
