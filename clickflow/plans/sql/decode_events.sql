-- Decoded events (the properties map is checked through with_properties).
SELECT id, topic, "partition", seq, append_time, event_type, ts_ms, device_id, is_new, latitude, longitude,
       os, channel, device_type, province, city, region, NULL AS properties
FROM events
