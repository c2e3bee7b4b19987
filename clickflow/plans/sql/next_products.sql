-- The three products that most devices turn to directly after each product, within 30 minutes.
, followed AS (
  SELECT device_id, product_id, ts_ms,
         lead(product_id) OVER w AS next_product_id, lead(ts_ms) OVER w AS next_ms
  FROM events
  WHERE starts_with(event_type, 'product') AND device_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts_ms, seq, id)
),
pairs AS (
  SELECT product_id, next_product_id, count(DISTINCT device_id) AS devices
  FROM followed WHERE next_product_id <> product_id AND next_ms - ts_ms <= 1800000 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY devices DESC, next_product_id) AS rank FROM pairs
)
SELECT product_id, rank, next_product_id, devices FROM ranked WHERE rank <= 3
