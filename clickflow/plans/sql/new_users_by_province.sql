-- Launches from new and returning devices per province (dictionary, payload, geocoder).
, flagged AS (
  SELECT f_province AS province,
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq, id) = 1 AS INTEGER) AS is_first_seen
  FROM area_filled WHERE event_type = 'appLaunch' AND device_id IS NOT NULL
)
SELECT province, is_first_seen, count(*) AS n FROM flagged GROUP BY ALL
