-- Room visits per device and anchor: enter, next leave and previous leave.
, room AS (
  SELECT id, device_id, anchor_id, ts_ms, seq, event_type = 'liveEnter' AS is_enter
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, anchor_id ORDER BY ts_ms, seq, id) AS pos,
         lag(is_enter) OVER (PARTITION BY device_id, anchor_id ORDER BY ts_ms, seq, id) AS prev_is_enter
  FROM room
),
firsts AS (SELECT device_id, anchor_id, min(pos) AS first_enter FROM ordered WHERE is_enter GROUP BY ALL),
starts AS (SELECT * FROM ordered WHERE is_enter AND (prev_is_enter IS NULL OR NOT prev_is_enter))
SELECT s.id AS enter_id, s.device_id, s.anchor_id, s.ts_ms AS enter_ms,
       (SELECT o.ts_ms FROM ordered o WHERE o.device_id = s.device_id AND o.anchor_id = s.anchor_id
          AND NOT o.is_enter AND o.pos > s.pos ORDER BY o.pos LIMIT 1) AS leave_ms,
       (SELECT o.ts_ms FROM ordered o, firsts f WHERE o.device_id = s.device_id AND o.anchor_id = s.anchor_id
          AND f.device_id = s.device_id AND f.anchor_id = s.anchor_id
          AND NOT o.is_enter AND o.pos < s.pos AND o.pos > f.first_enter ORDER BY o.pos DESC LIMIT 1) AS prev_leave_ms
FROM starts s
