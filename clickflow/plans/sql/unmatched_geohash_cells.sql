-- Cells events touch that the dictionary does not list.
SELECT geohash, count(*) AS events, count(DISTINCT device_id) AS devices, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM area_left WHERE geohash IS NOT NULL AND NOT matched
GROUP BY geohash
