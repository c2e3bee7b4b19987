-- Launches per province using only dictionary hits; flags set after the filter.
, flagged AS (
  SELECT a_province AS province,
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq, id) = 1 AS INTEGER) AS is_first_seen
  FROM area_left WHERE event_type = 'appLaunch' AND device_id IS NOT NULL AND matched
)
SELECT province, is_first_seen, count(*) AS n FROM flagged GROUP BY ALL
