-- needs: hot_products
-- Each window's leaders as one ordered list.
SELECT window_start, window_end, event_type, category_id,
       list({'product_id': product_id, 'n': n} ORDER BY rank) AS top
FROM hot_products GROUP BY ALL
