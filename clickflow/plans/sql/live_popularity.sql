-- needs: pair_visits
-- Popularity points per anchor: visits that last and follow a long absence.
SELECT anchor_id, count(*) AS points FROM pair_visits
WHERE (leave_ms IS NULL OR leave_ms - enter_ms >= 60000)
  AND (prev_leave_ms IS NULL OR enter_ms - prev_leave_ms > 1800000)
GROUP BY anchor_id
