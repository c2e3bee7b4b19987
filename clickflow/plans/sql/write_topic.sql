-- needs: top_product_lists
-- Published leaderboard messages read back (window bounds in epoch ms).
SELECT epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end, event_type, category_id, top
FROM top_product_lists
