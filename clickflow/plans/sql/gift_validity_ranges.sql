-- Gift versions with their validity ranges.
, versions AS (SELECT DISTINCT ON (id, update_time) * FROM gift_changes ORDER BY id, update_time)
SELECT id, name, points, deleted, update_time AS valid_from,
       lead(update_time) OVER (PARTITION BY id ORDER BY update_time) AS valid_to,
       row_number() OVER (PARTITION BY id ORDER BY update_time) = 1 AS first
FROM versions
