-- Landed detail with replays collapsed per (date, hour, id).
SELECT id, device_id, event_type, is_new, os, province, channel, device_type, event_ms, date, hour, process_time
FROM (SELECT *, row_number() OVER (PARTITION BY date, hour, id ORDER BY process_time DESC, event_ms DESC) AS r
      FROM detail_landed)
WHERE r = 1
