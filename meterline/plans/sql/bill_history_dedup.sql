-- One row per distinct bill: its least-id copy and the number of copies.
WITH r AS (
  SELECT *, row_number() OVER (w ORDER BY id) AS rn, count(*) OVER w AS copies
  FROM bill_history
  WINDOW w AS (PARTITION BY app_id, room_id, profile, "count", end_time, start_time,
                            video_count, audio_count))
SELECT id, app_id, room_id, profile, "count", end_time, start_time, video_count,
       audio_count, insert_time, copies
FROM r WHERE rn = 1
