-- Product events per 10-minute sliding window, event type, category and product.
, product_events AS (
  SELECT id, ts_ms, event_type, category_id, product_id FROM events
  WHERE starts_with(event_type, 'product') AND category_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 600000) AS window_end, event_type, category_id,
       product_id, count(*) AS n
FROM (SELECT (ts_ms // 60000) * 60000 - k * 60000 AS ws, * FROM product_events, range(10) t(k))
GROUP BY ws, event_type, category_id, product_id
