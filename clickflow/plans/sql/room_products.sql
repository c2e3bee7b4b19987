-- needs: room_stays
-- Product events by the room that their device was watching.
SELECT s.anchor_id, e.product_id, e.event_type, count(*) AS events, count(DISTINCT e.device_id) AS devices
FROM events e LEFT JOIN room_stays s ON s.device_id = e.device_id AND e.ts_ms >= s.start_ms AND e.ts_ms < s.end_ms
WHERE starts_with(e.event_type, 'product') AND e.product_id IS NOT NULL
GROUP BY ALL
