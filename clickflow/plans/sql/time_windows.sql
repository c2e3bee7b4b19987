-- Each product event with every 10-minute window (1-minute slide) holding it.
SELECT id, ts_ms, epoch_ms((ts_ms // 60000) * 60000 - k * 60000) AS window_start,
       epoch_ms((ts_ms // 60000) * 60000 - k * 60000 + 600000) AS window_end
FROM events, range(10) t(k)
WHERE starts_with(event_type, 'product') AND category_id IS NOT NULL AND product_id IS NOT NULL
