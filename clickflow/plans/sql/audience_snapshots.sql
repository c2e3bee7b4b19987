-- Room counters as of each 10-second tick in which the room had events.
, room AS (
  SELECT anchor_id, device_id, ts_ms, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, event_type = 'liveEnter' AS is_enter,
         (ts_ms // 10000 + 1) * 10000 AS tick
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
ticks AS (SELECT DISTINCT anchor_id, date, tick FROM room)
SELECT t.anchor_id, t.date, epoch_ms(t.tick) AS tick,
       count(DISTINCT CASE WHEN r.is_enter THEN r.device_id END) AS uv,
       count(*) FILTER (WHERE r.is_enter) AS pv,
       count(*) FILTER (WHERE r.is_enter) - count(*) FILTER (WHERE NOT r.is_enter) AS online
FROM ticks t JOIN room r ON r.anchor_id = t.anchor_id AND r.date = t.date AND r.ts_ms < t.tick
GROUP BY t.anchor_id, t.date, t.tick
