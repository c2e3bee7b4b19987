-- Events in a listed cell with the dictionary's area.
SELECT id, geohash, a_province AS province, a_city AS city, a_region AS region FROM area_left WHERE matched
