-- needs: pair_visits
-- Visits that are the pair's first or follow more than 30 minutes away.
SELECT * FROM pair_visits WHERE prev_leave_ms IS NULL OR enter_ms - prev_leave_ms > 1800000
