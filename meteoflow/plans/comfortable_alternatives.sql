-- Nearest comfortable place to each place in severe weather, by measuring every pair.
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
),
flagged AS (
  SELECT window_end, city, temperature, humidity, condition_main, latitude AS lat, longitude AS lon,
    CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'Severe Weather'
         WHEN temperature > 28 THEN 'Hot'
         WHEN temperature < 18 THEN 'Cold'
         WHEN temperature >= 18 AND temperature <= 28 AND humidity > 75 THEN 'Humid'
         ELSE 'Comfortable' END AS flag
  FROM summary
),
severe AS (SELECT * FROM flagged WHERE flag = 'Severe Weather'),
comfortable AS (
  SELECT city, lat, lon FROM flagged
  WHERE flag = 'Comfortable' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
pairs AS (
  SELECT s.city, c.city AS alternative,
         pow(sin(radians(c.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.lon) / 2), 2) AS h
  FROM severe s, comfortable c
  WHERE s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180 AND (s.lat != c.lat OR s.lon != c.lon)
),
best AS (SELECT city, min({'d': 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)), 'a': alternative}) AS b FROM pairs GROUP BY city)
SELECT window_end, city, condition_main, b.a AS alternative, b.d AS distance_km
FROM severe LEFT JOIN best USING (city)
