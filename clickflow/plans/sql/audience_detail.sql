-- Room detail rows without the load time.
SELECT id, anchor_id, device_id, event_type, os, province, channel, device_type, epoch_ms(ts_ms) AS event_time,
       strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour
FROM events WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL
