-- Properties the jobs use, as columns.
SELECT id, anchor_id, category_id, product_id, gift_id FROM events
