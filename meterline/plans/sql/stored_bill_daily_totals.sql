-- Daily totals per app over distinct bills, with how many had replayed copies.
WITH r AS (
  SELECT *, row_number() OVER (w ORDER BY id) AS rn, count(*) OVER w AS copies
  FROM bill_history
  WINDOW w AS (PARTITION BY app_id, room_id, profile, "count", end_time, start_time,
                            video_count, audio_count))
SELECT CAST(timezone('UTC', insert_time) AS DATE) AS day, app_id, count(*) AS bills,
       sum("count") AS records, sum(video_count) AS video_total,
       sum(audio_count) AS audio_total, count(*) FILTER (WHERE copies > 1) AS replayed
FROM r WHERE rn = 1 GROUP BY 1, 2
