-- Gift rows changed after the poll cursor (deletes included), exact repeats once.
SELECT DISTINCT id, name, points, create_time, update_time, deleted FROM gift_changes
WHERE update_time > TIMESTAMPTZ '2026-05-10 00:00:00+00'
