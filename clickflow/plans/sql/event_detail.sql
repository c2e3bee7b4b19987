-- Warehouse detail row of each event (the load time is the run's own).
SELECT id, device_id, event_type, is_new, os, province, channel, device_type, ts_ms AS event_ms,
       strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour,
       CAST(now() AS TIMESTAMPTZ) AS process_time
FROM events
