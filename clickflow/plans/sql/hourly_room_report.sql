-- needs: enrich_gifts_as_of, pair_visits
-- Per anchor, UTC day and hour: audience, gift earnings and popularity.
, hour_room AS (
  SELECT anchor_id, device_id, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour,
         event_type = 'liveEnter' AS is_enter
  FROM events
  WHERE event_type IN ('liveEnter', 'liveLeave') AND anchor_id IS NOT NULL AND device_id IS NOT NULL
),
hour_audience AS (
  SELECT anchor_id, date, hour, count(DISTINCT CASE WHEN is_enter THEN device_id END) AS uv,
         count(*) FILTER (WHERE is_enter) AS pv,
         count(*) FILTER (WHERE is_enter) - count(*) FILTER (WHERE NOT is_enter) AS online
  FROM hour_room GROUP BY ALL
),
hour_gifts AS (
  SELECT anchor_id, strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour,
         count(*) AS rewards, CAST(sum(CAST(coalesce(points, 0) AS DECIMAL(38, 10))) AS DOUBLE) AS gift_points,
         count(*) FILTER (WHERE points IS NULL) AS unknown_gifts
  FROM enrich_gifts_as_of GROUP BY ALL
),
hour_pop AS (
  SELECT anchor_id, strftime(epoch_ms(enter_ms), '%Y%m%d') AS date, strftime(epoch_ms(enter_ms), '%H') AS hour,
         count(*) AS popularity
  FROM pair_visits
  WHERE (leave_ms IS NULL OR leave_ms - enter_ms >= 60000)
    AND (prev_leave_ms IS NULL OR enter_ms - prev_leave_ms > 1800000)
  GROUP BY ALL
),
hour_keys AS (
  SELECT anchor_id, date, hour FROM hour_audience UNION SELECT anchor_id, date, hour FROM hour_gifts
  UNION SELECT anchor_id, date, hour FROM hour_pop
)
SELECT k.anchor_id, k.date, k.hour, coalesce(a.uv, 0) AS uv, coalesce(a.pv, 0) AS pv, coalesce(a.online, 0) AS online,
       coalesce(g.rewards, 0) AS rewards, coalesce(g.gift_points, 0.0) AS gift_points,
       coalesce(g.unknown_gifts, 0) AS unknown_gifts, coalesce(p.popularity, 0) AS popularity
FROM hour_keys k
LEFT JOIN hour_audience a ON a.anchor_id = k.anchor_id AND a.date = k.date AND a.hour = k.hour
LEFT JOIN hour_gifts g ON g.anchor_id = k.anchor_id AND g.date = k.date AND g.hour = k.hour
LEFT JOIN hour_pop p ON p.anchor_id = k.anchor_id AND p.date = k.date AND p.hour = k.hour
