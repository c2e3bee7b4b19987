-- needs: pair_visits
-- Popularity points per viewing device.
SELECT device_id, count(*) AS points FROM pair_visits
WHERE (leave_ms IS NULL OR leave_ms - enter_ms >= 60000)
  AND (prev_leave_ms IS NULL OR enter_ms - prev_leave_ms > 1800000)
GROUP BY device_id
