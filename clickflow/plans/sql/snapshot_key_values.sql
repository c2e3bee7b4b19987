-- Daily room counters as key 'anchor-date' and value 'uv,pv,online'.
, room AS (
  SELECT anchor_id, device_id, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, event_type = 'liveEnter' AS is_enter
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
counters AS (
  SELECT anchor_id, date, count(DISTINCT CASE WHEN is_enter THEN device_id END) AS uv,
         count(*) FILTER (WHERE is_enter) AS pv,
         count(*) FILTER (WHERE is_enter) - count(*) FILTER (WHERE NOT is_enter) AS online
  FROM room GROUP BY anchor_id, date
)
SELECT anchor_id || '-' || date AS field, CAST(uv AS VARCHAR) || ',' || CAST(pv AS VARCHAR) || ',' || CAST(online AS VARCHAR) AS value
FROM counters
