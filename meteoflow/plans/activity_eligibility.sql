-- Beach and outdoor-exclusion marks of each summarised place.
WITH anchor AS (SELECT (max("timestamp") // 300) * 300 AS hi FROM readings),
win AS (
  SELECT r.*, make_timestamp(anchor.hi * 1000000) AS window_end
  FROM readings r, anchor
  WHERE r."timestamp" >= anchor.hi - 1800 AND r."timestamp" < anchor.hi
),
summary AS (
  SELECT window_end, city,
         avg(temperature) AS temperature,
         CAST(avg(humidity) AS DOUBLE) AS humidity,
         max(wind_speed) AS wind_speed,
         CAST(avg(visibility) AS DOUBLE) AS visibility,
         CAST(avg(cloudiness) AS DOUBLE) AS cloudiness,
         arg_max(condition_main, {'t': "timestamp", 's': seq}) FILTER (WHERE condition_main IS NOT NULL) AS condition_main,
         arg_max(latitude, {'t': "timestamp", 's': seq}) FILTER (WHERE latitude IS NOT NULL) AS latitude,
         arg_max(longitude, {'t': "timestamp", 's': seq}) FILTER (WHERE longitude IS NOT NULL) AS longitude,
         arg_max(country, {'t': "timestamp", 's': seq}) FILTER (WHERE country IS NOT NULL) AS country,
         arg_max(timestamp_readable, {'t': "timestamp", 's': seq}) FILTER (WHERE timestamp_readable IS NOT NULL) AS timestamp_readable
  FROM win
  WHERE city IS NOT NULL
  GROUP BY window_end, city
)
SELECT window_end, city,
       city IN ('Rio de Janeiro', 'San Francisco', 'Barcelona', 'Puerto Princesa', 'Dubai',
                'Cape Town', 'Sydney', 'Bali', 'Malé') AS is_beach,
       city IN ('Malé', 'Bali') AS outdoor_excluded
FROM summary
