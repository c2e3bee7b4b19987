-- Area with geocoder answers filling points that lack province and city, in listed cells too.
SELECT a.id, CASE WHEN needs THEN g.province ELSE a.a_province END AS province,
       CASE WHEN needs THEN g.city ELSE a.a_city END AS city, a.a_region AS region,
       CASE WHEN needs AND (g.province IS NOT NULL OR g.city IS NOT NULL) THEN 'geocoder'
            WHEN matched THEN 'dictionary'
            WHEN a.a_province IS NOT NULL OR a.a_city IS NOT NULL THEN 'payload'
            ELSE 'none' END AS source
FROM (SELECT *, a_province IS NULL AND a_city IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS needs
      FROM area_left) a
LEFT JOIN geocoded g ON a.needs AND a.latitude = g.latitude AND a.longitude = g.longitude
