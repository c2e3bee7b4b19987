-- Rewards priced with the current catalogue.
, cur AS (
  SELECT id, name, points FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_time DESC) AS r
    FROM (SELECT DISTINCT ON (id, update_time) * FROM gift_changes ORDER BY id, update_time))
  WHERE r = 1 AND deleted = 0
)
SELECT e.id, e.anchor_id, e.gift_id, CASE WHEN c.id IS NULL THEN CAST(e.gift_id AS VARCHAR) ELSE c.name END AS name, c.points
FROM events e LEFT JOIN cur c ON c.id = e.gift_id
WHERE e.event_type = 'liveReward' AND e.anchor_id IS NOT NULL AND e.gift_id IS NOT NULL
