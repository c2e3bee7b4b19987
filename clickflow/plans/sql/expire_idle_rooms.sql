-- All-time room counters per anchor, restarting after 24 h without events.
, room AS (
  SELECT id, seq, anchor_id, device_id, ts_ms, event_type = 'liveEnter' AS is_enter FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY anchor_id ORDER BY ts_ms, seq, id) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (PARTITION BY anchor_id ORDER BY ts_ms, seq, id) >= 86400000
                 THEN 1 ELSE 0 END AS starts
  FROM room
),
spells AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY anchor_id ORDER BY ts_ms, seq, id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell
  FROM gaps
)
SELECT anchor_id, spell, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(DISTINCT CASE WHEN is_enter THEN device_id END) AS uv,
       count(*) FILTER (WHERE is_enter) AS pv,
       count(*) FILTER (WHERE is_enter) - count(*) FILTER (WHERE NOT is_enter) AS online
FROM spells GROUP BY anchor_id, spell
