-- Discomfort flag of a place in each closed sliding window where it differs from the one before.
WITH slid AS (
  SELECT r.*, unnest(range(("timestamp" // 300) - 5, ("timestamp" // 300) + 1)) AS s
  FROM readings r
  WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
),
summary AS (
  SELECT make_timestamp(s * 300 * 1000000) AS window_start,
         make_timestamp((s + 6) * 300 * 1000000) AS window_end,
         city,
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
  FROM slid
  GROUP BY s, city
),
closed AS (
  SELECT make_timestamp((max("timestamp") - 600) * 1000000) AS limit_end
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
),
flagged AS (
  SELECT window_end, city, temperature, humidity, condition_main,
    CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'Severe Weather'
         WHEN temperature > 28 THEN 'Hot'
         WHEN temperature < 18 THEN 'Cold'
         WHEN temperature >= 18 AND temperature <= 28 AND humidity > 75 THEN 'Humid'
         ELSE 'Comfortable' END AS flag
  FROM summary, closed WHERE window_end <= limit_end
)
SELECT window_end, city, previous_flag, flag, temperature, humidity, condition_main
FROM (SELECT *, lag(flag) OVER (PARTITION BY city ORDER BY window_end) AS previous_flag FROM flagged)
WHERE flag IS DISTINCT FROM previous_flag
