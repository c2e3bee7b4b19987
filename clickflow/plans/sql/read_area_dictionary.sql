-- Area dictionary, the last entry winning per geohash.
SELECT geohash, province, city, region FROM area_dictionary
