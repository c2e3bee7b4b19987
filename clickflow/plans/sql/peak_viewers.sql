-- needs: room_stays
-- Most viewers of each room and day: the peak is always reached at the start of some stay.
, day_parts AS (
  SELECT device_id, anchor_id, d AS day, greatest(start_ms, d * 86400000) AS a, least(end_ms, (d + 1) * 86400000) AS b
  FROM room_stays, LATERAL (SELECT unnest(range(start_ms // 86400000, (end_ms - 1) // 86400000 + 1)) AS d)
),
moments AS (
  SELECT m.anchor_id, m.day, m.a AS at_ms, count(DISTINCT p.device_id) AS viewers
  FROM (SELECT DISTINCT anchor_id, day, a FROM day_parts) m
  JOIN day_parts p ON p.anchor_id = m.anchor_id AND p.day = m.day AND p.a <= m.a AND p.b > m.a
  GROUP BY ALL
),
peaks AS (
  SELECT anchor_id, day, viewers, at_ms, row_number() OVER (PARTITION BY anchor_id, day ORDER BY viewers DESC, at_ms) AS r
  FROM moments
),
watched AS (SELECT anchor_id, day, sum(b - a) AS watch_ms FROM day_parts GROUP BY ALL)
SELECT p.anchor_id, strftime(epoch_ms(p.day * 86400000), '%Y%m%d') AS date, viewers AS peak, at_ms AS peak_ms,
       CAST(watch_ms AS BIGINT) AS watch_ms
FROM peaks p JOIN watched w ON w.anchor_id = p.anchor_id AND w.day = p.day
WHERE r = 1
