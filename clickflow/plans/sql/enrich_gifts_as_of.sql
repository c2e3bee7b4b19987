-- Rewards priced with the gift version valid at their event time.
, versions AS (
  SELECT id AS vid, name AS vname, points AS vpoints, deleted AS vdeleted, update_time AS valid_from,
         CAST(ceil(epoch_us(update_time) / 1000.0) AS BIGINT) AS vfrom,
         CAST(ceil(epoch_us(lead(update_time) OVER (PARTITION BY id ORDER BY update_time)) / 1000.0) AS BIGINT) AS vto,
         row_number() OVER (PARTITION BY id ORDER BY update_time) = 1 AS vfirst
  FROM (SELECT DISTINCT ON (id, update_time) * FROM gift_changes ORDER BY id, update_time)
),
rewards AS (
  SELECT id, seq, anchor_id, gift_id, ts_ms FROM events
  WHERE event_type = 'liveReward' AND anchor_id IS NOT NULL AND gift_id IS NOT NULL
),
priced AS (
  SELECT r.*, v.valid_from AS version_time,
         coalesce(v.vdeleted = 0 AND v.vpoints IS NOT NULL, false) AS priced, v.vname, v.vpoints
  FROM rewards r LEFT JOIN versions v
    ON v.vid = r.gift_id AND (r.ts_ms >= v.vfrom OR v.vfirst) AND (v.vto IS NULL OR r.ts_ms < v.vto)
)
SELECT id, anchor_id, gift_id, ts_ms, version_time,
       CASE WHEN priced THEN vname ELSE CAST(gift_id AS VARCHAR) END AS name,
       CASE WHEN priced THEN vpoints END AS points
FROM priced
