-- Top 3 products per 10-second tumbling window, event type and category.
, product_events AS (
  SELECT id, ts_ms, event_type, category_id, product_id FROM events
  WHERE starts_with(event_type, 'product') AND category_id IS NOT NULL AND product_id IS NOT NULL
),
counts AS (
  SELECT (ts_ms // 10000) * 10000 AS ws, event_type, category_id, product_id, count(*) AS n
  FROM product_events GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ws, event_type, category_id ORDER BY n DESC, product_id) AS rnk
  FROM counts
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, event_type, category_id,
       product_id, n, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 3
