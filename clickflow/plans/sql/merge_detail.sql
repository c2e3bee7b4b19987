-- needs: event_detail
-- Landed detail upserted with this run's detail rows, newest version per (date, hour, id).
, merged_input AS (
  SELECT id, device_id, event_type, is_new, os, province, channel, device_type, event_ms, date, hour,
         CAST(process_time AS TIMESTAMPTZ) AS process_time, 0 AS run
  FROM detail_landed
  UNION ALL
  SELECT id, device_id, event_type, is_new, os, province, channel, device_type, event_ms, date, hour,
         process_time, 1 AS run
  FROM event_detail
)
SELECT id, device_id, event_type, is_new, os, province, channel, device_type, event_ms, date, hour, process_time
FROM (SELECT *, row_number() OVER (PARTITION BY date, hour, id ORDER BY run DESC, process_time DESC, event_ms DESC) AS r
      FROM merged_input)
WHERE r = 1
