-- Hourly warehouse report over the replay-collapsed detail.
SELECT date, hour, event_type, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE is_new = 1) AS flagged_new
FROM (SELECT *, row_number() OVER (PARTITION BY date, hour, id ORDER BY process_time DESC, event_ms DESC) AS r
      FROM detail_landed)
WHERE r = 1 GROUP BY ALL
