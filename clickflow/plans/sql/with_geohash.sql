-- Geohash cell of each event.
SELECT id, latitude, longitude, geohash FROM located
