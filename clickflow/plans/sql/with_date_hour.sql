-- UTC date and hour of each event's time.
SELECT id, ts_ms, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour FROM events
