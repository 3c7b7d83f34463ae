-- Polled place that each city name means, by spelling or else by the newest position.
WITH names AS (
  SELECT DISTINCT city, trim(lower(nfc_normalize(city)), chr(32) || chr(9) || chr(10) || chr(13)) AS spelling
  FROM (SELECT city FROM readings UNION SELECT city FROM weather_history) WHERE city != ''
),
polled AS (SELECT *, trim(lower(nfc_normalize(query_name)), chr(32) || chr(9) || chr(10) || chr(13)) AS spelling FROM places),
named AS (SELECT spelling, min(place_id) AS place_id FROM polled GROUP BY spelling),
last AS (
  SELECT spelling, arg_max({'lat': latitude, 'lon': longitude}, {'t': "timestamp", 's': seq}) AS p
  FROM readings JOIN names USING (city)
  WHERE "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY spelling
),
distances AS (
  SELECT l.spelling, place_id,
         2 * 6371 * asin(sqrt(pow(sin(radians(latitude - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - p.lon) / 2), 2))) AS km
  FROM last l, places
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (SELECT spelling, arg_min(place_id, {'km': km, 'id': place_id}) AS place_id FROM distances WHERE km <= 25 GROUP BY spelling)
SELECT n.city, coalesce(a.place_id, b.place_id) AS place_id, query_name,
       CASE WHEN a.place_id IS NOT NULL THEN 'name' WHEN b.place_id IS NOT NULL THEN 'position' END AS matched_by
FROM names n LEFT JOIN named a USING (spelling) LEFT JOIN near b USING (spelling)
LEFT JOIN places ON places.place_id = coalesce(a.place_id, b.place_id)
