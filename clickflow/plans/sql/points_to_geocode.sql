-- Distinct points still lacking province and city, with their demand.
SELECT latitude, longitude, count(*) AS events, count(DISTINCT device_id) AS devices
FROM area_left
WHERE a_province IS NULL AND a_city IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
