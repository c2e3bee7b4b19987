-- Stays of devices in live rooms: from an enter to the next enter anywhere, the next leave of the room, or 24 hours.
, room_events AS (
  SELECT ts_ms, seq, id, device_id, anchor_id, event_type = 'liveEnter' AS is_enter,
         row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq, id) AS pos
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
stay_ends AS (
  SELECT e.device_id, e.anchor_id, e.ts_ms AS start_ms,
         least(e.ts_ms + 86400000, min(n.ts_ms) FILTER (WHERE n.is_enter OR n.anchor_id = e.anchor_id)) AS end_ms
  FROM room_events e LEFT JOIN room_events n ON n.device_id = e.device_id AND n.pos > e.pos
  WHERE e.is_enter
  GROUP BY e.device_id, e.anchor_id, e.ts_ms, e.pos
)
SELECT * FROM stay_ends WHERE end_ms > start_ms
