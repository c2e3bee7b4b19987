-- Decoded app events, one row per distinct accepted message (DuckDB dialect).
-- Used as a common table expression by the other expected-result queries.
messages AS (
  SELECT DISTINCT topic, "partition", "offset", append_time, decode(value) AS txt
  FROM app_records
),
parsed AS (
  SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS id,
         topic, "partition", "offset" AS seq, append_time, txt,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM messages
),
typed AS (
  SELECT *,
         CASE WHEN json_type(j, '$.eventId') = 'VARCHAR' THEN j ->> '$.eventId' END AS event_type,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT)
              WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(j ->> '$.timestamp', '[0-9]+')
                THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS ts_ms
  FROM parsed
),
classified AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN event_type IS NULL OR event_type = '' THEN 'no_event_type'
              WHEN ts_ms IS NULL THEN 'no_timestamp' END AS reason
  FROM typed
),
events AS (
  SELECT id, topic, "partition", seq, append_time, event_type, ts_ms,
         j ->> '$.deviceId' AS device_id,
         CASE WHEN json_type(j, '$.isNew') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.isNew' AS INTEGER)
              WHEN json_type(j, '$.isNew') = 'VARCHAR' AND regexp_full_match(j ->> '$.isNew', '[0-9]+')
                THEN TRY_CAST(j ->> '$.isNew' AS INTEGER) END AS is_new,
         CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.latitude' AS DOUBLE)
              WHEN json_type(j, '$.latitude') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.latitude', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(j ->> '$.latitude' AS DOUBLE) END AS latitude,
         CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.longitude' AS DOUBLE)
              WHEN json_type(j, '$.longitude') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.longitude', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(j ->> '$.longitude' AS DOUBLE) END AS longitude,
         j ->> '$.osName' AS os,
         j ->> '$.releaseChannel' AS channel,
         j ->> '$.deviceType' AS device_type,
         j ->> '$.province' AS province,
         j ->> '$.city' AS city,
         j ->> '$.region' AS region,
         j -> '$.properties' AS props,
         j ->> '$.properties.anchor_id' AS anchor_id,
         j ->> '$.properties.category_id' AS category_id,
         j ->> '$.properties.product_id' AS product_id,
         CASE WHEN regexp_full_match(j ->> '$.properties.gift_id', '[+-]?[0-9]+')
              THEN TRY_CAST(j ->> '$.properties.gift_id' AS INTEGER) END AS gift_id
  FROM classified
  WHERE reason IS NULL
)
,
-- Geohash (precision 6) and area of each event, for the area queries.
located AS (
  SELECT *,
         CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN
           list_aggregate(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz',
             CAST(((gh_code >> (25 - 5 * i)) & 31) AS INTEGER) + 1, 1)), 'string_agg', '')
         END AS geohash
  FROM (
    SELECT *, list_sum(list_transform(range(15), lambda k:
             (((gh_x >> (14 - k)) & 1) << (29 - 2 * k)) | (((gh_y >> (14 - k)) & 1) << (28 - 2 * k)))) AS gh_code
    FROM (
      SELECT *, CAST(least(floor((longitude + 180) / 360 * 32768), 32767) AS BIGINT) AS gh_x,
                CAST(least(floor((latitude + 90) / 180 * 32768), 32767) AS BIGINT) AS gh_y
      FROM events
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    )
  )
  UNION ALL BY NAME
  SELECT *, NULL AS gh_x, NULL AS gh_y, NULL AS gh_code, NULL AS geohash FROM events
  WHERE NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
     OR latitude IS NULL OR longitude IS NULL
),
area_dictionary AS (
  SELECT geohash, province, city, region
  FROM (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY entry_no DESC) AS r
        FROM area_dict WHERE geohash IS NOT NULL)
  WHERE r = 1
),
geocoded AS (
  SELECT latitude, longitude,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.regeocode.addressComponent.province') = 'VARCHAR'
                   AND body ->> '$.regeocode.addressComponent.province' <> ''
              THEN body ->> '$.regeocode.addressComponent.province' END AS province,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.regeocode.addressComponent.city') = 'VARCHAR'
                   AND body ->> '$.regeocode.addressComponent.city' <> ''
              THEN body ->> '$.regeocode.addressComponent.city' END AS city
  FROM (SELECT DISTINCT * FROM geocoder_responses)
),
area_left AS (
  SELECT l.*, d.geohash IS NOT NULL AS matched,
         CASE WHEN d.geohash IS NOT NULL THEN d.province ELSE l.province END AS a_province,
         CASE WHEN d.geohash IS NOT NULL THEN d.city ELSE l.city END AS a_city,
         CASE WHEN d.geohash IS NOT NULL THEN d.region ELSE l.region END AS a_region
  FROM located l LEFT JOIN area_dictionary d ON l.geohash = d.geohash
),
area_filled AS (
  SELECT a.*,
         CASE WHEN needs THEN g.province ELSE a.a_province END AS f_province,
         CASE WHEN needs THEN g.city ELSE a.a_city END AS f_city,
         CASE WHEN matched THEN 'dictionary'
              WHEN NOT needs AND (a.a_province IS NOT NULL OR a.a_city IS NOT NULL) THEN 'payload'
              WHEN needs AND (g.province IS NOT NULL OR g.city IS NOT NULL) THEN 'geocoder'
              ELSE 'none' END AS source
  FROM (SELECT *, NOT matched AND a_province IS NULL AND a_city IS NULL
                  AND latitude IS NOT NULL AND longitude IS NOT NULL AS needs FROM area_left) a
  LEFT JOIN geocoded g ON a.needs AND a.latitude = g.latitude AND a.longitude = g.longitude
)
