-- All events; a listed cell sets the area.
SELECT id, geohash, matched, a_province AS province, a_city AS city, a_region AS region FROM area_left
