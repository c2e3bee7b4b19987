-- Each device's earliest launch flagged 1, later launches 0.
SELECT id, device_id, ts_ms, is_new,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq, id) = 1 AS INTEGER) AS is_first_seen
FROM events WHERE event_type = 'appLaunch' AND device_id IS NOT NULL
