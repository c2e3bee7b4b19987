-- Distinct viewers, entries and online balance per anchor and UTC day.
, aud_room AS (
  SELECT anchor_id, device_id, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, event_type = 'liveEnter' AS is_enter
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
)
SELECT anchor_id, date, count(DISTINCT CASE WHEN is_enter THEN device_id END) AS uv,
       count(*) FILTER (WHERE is_enter) AS pv,
       count(*) FILTER (WHERE is_enter) - count(*) FILTER (WHERE NOT is_enter) AS online
FROM aud_room GROUP BY anchor_id, date
