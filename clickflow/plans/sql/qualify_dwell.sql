-- needs: pair_visits
-- Visits of at least 60 s, or still open.
SELECT *, leave_ms IS NULL AS open FROM pair_visits
WHERE leave_ms IS NULL OR leave_ms - enter_ms >= 60000
