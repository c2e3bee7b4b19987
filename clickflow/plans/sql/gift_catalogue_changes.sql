-- Each gift version with what changed since the previous one.
, versions AS (
  SELECT *, lag(name) OVER w AS prev_name, lag(points) OVER w AS points_before,
         lag(deleted) OVER w AS prev_deleted, row_number() OVER w AS n
  FROM (SELECT DISTINCT ON (id, update_time) * FROM gift_changes ORDER BY id, update_time)
  WINDOW w AS (PARTITION BY id ORDER BY update_time)
)
SELECT id, update_time AS changed_at,
       CASE WHEN n = 1 THEN 'first'
            WHEN deleted = 1 AND prev_deleted = 0 THEN 'deleted'
            WHEN deleted = 0 AND prev_deleted = 1 THEN 'restored'
            WHEN points IS DISTINCT FROM points_before THEN 'repriced'
            WHEN name IS DISTINCT FROM prev_name THEN 'renamed'
            ELSE 'unchanged' END AS change,
       name, points_before, points AS points_after, deleted
FROM versions
