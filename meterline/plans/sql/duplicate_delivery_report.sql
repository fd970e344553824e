-- Offsets that landed more than once, with the number of copies.
SELECT topic, "partition", "offset", count(*) AS copies
FROM usage_log
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
