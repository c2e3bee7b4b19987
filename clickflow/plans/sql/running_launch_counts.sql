-- Launch count of each province and first-seen group after every launch.
, flagged AS (
  SELECT id, ts_ms, seq, f_province AS province,
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq, id) = 1 AS INTEGER) AS is_first_seen
  FROM area_filled WHERE event_type = 'appLaunch' AND device_id IS NOT NULL
)
SELECT id, province, is_first_seen,
       count(*) OVER (PARTITION BY province, is_first_seen ORDER BY ts_ms, seq, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_n
FROM flagged
