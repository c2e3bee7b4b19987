-- Devices per day and channel that launch, enter a room afterwards, and then browse products or give.
, device_days AS (SELECT *, ts_ms // 86400000 AS day FROM events WHERE device_id IS NOT NULL),
launched AS (
  SELECT device_id, day, min(ts_ms) AS launch_ms FROM device_days WHERE event_type = 'appLaunch' GROUP BY ALL
),
channels AS (
  SELECT l.device_id, l.day, l.launch_ms, min(d.channel) AS channel
  FROM launched l JOIN device_days d ON d.device_id = l.device_id AND d.ts_ms = l.launch_ms AND d.event_type = 'appLaunch'
  GROUP BY ALL
),
enters AS (
  SELECT c.device_id, c.day, min(d.ts_ms) AS enter_ms
  FROM channels c JOIN device_days d ON d.device_id = c.device_id AND d.day = c.day
  WHERE d.event_type = 'liveEnter' AND d.ts_ms >= c.launch_ms GROUP BY ALL
),
later AS (
  SELECT n.device_id, n.day, bool_or(starts_with(d.event_type, 'product')) AS browsed, bool_or(d.event_type = 'liveReward') AS rewarded
  FROM enters n JOIN device_days d ON d.device_id = n.device_id AND d.day = n.day AND d.ts_ms >= n.enter_ms
  GROUP BY ALL
)
SELECT strftime(epoch_ms(c.day * 86400000), '%Y%m%d') AS date, c.channel, count(*) AS launched, count(l.device_id) AS entered,
       count(*) FILTER (WHERE l.browsed) AS browsed, count(*) FILTER (WHERE l.rewarded) AS rewarded
FROM channels c LEFT JOIN later l ON l.device_id = c.device_id AND l.day = c.day
GROUP BY ALL
