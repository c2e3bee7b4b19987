-- Latest version of each gift unless it is a soft delete.
, versions AS (SELECT DISTINCT ON (id, update_time) * FROM gift_changes ORDER BY id, update_time),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_time DESC) AS r FROM versions)
SELECT id, name, points, update_time FROM latest WHERE r = 1 AND deleted = 0
