-- Returning devices by first launch day and channel, over new messages and the newest landed rows of other ids.
, landed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY process_time DESC, event_ms DESC) AS r
  FROM detail_landed WHERE id NOT IN (SELECT id FROM events)
),
launches AS (
  SELECT device_id, event_ms, channel FROM landed WHERE r = 1 AND event_type = 'appLaunch' AND device_id IS NOT NULL
  UNION ALL
  SELECT device_id, ts_ms, channel FROM events WHERE event_type = 'appLaunch' AND device_id IS NOT NULL
),
firsts AS (SELECT device_id, min(event_ms) AS first_ms FROM launches GROUP BY ALL),
first_channels AS (
  SELECT f.device_id, f.first_ms, min(l.channel) AS channel
  FROM firsts f JOIN launches l ON l.device_id = f.device_id AND l.event_ms = f.first_ms GROUP BY ALL
)
SELECT strftime(epoch_ms(f.first_ms), '%Y%m%d') AS first_date, f.channel,
       CAST(l.event_ms // 86400000 - f.first_ms // 86400000 AS INTEGER) AS day, count(DISTINCT l.device_id) AS devices
FROM first_channels f JOIN launches l ON l.device_id = f.device_id
GROUP BY ALL
