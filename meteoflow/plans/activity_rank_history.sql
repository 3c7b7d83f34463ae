-- Top places per activity for every sliding window of history.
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
scored AS (
  SELECT *,
    CAST(CASE WHEN city IN ('Malé', 'Bali') OR condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 0
         ELSE (CASE WHEN temperature >= 17 AND temperature <= 24 THEN 50 ELSE 0 END)
            + (CASE WHEN humidity < 60 THEN 10 ELSE 0 END)
            + (CASE WHEN wind_speed <= 5 THEN 15 ELSE 0 END)
            + (CASE WHEN condition_main IN ('Clear', 'Clouds') THEN 25 ELSE 0 END) END AS INTEGER) AS outdoor_points,
    CAST((CASE WHEN temperature >= 18 AND temperature <= 28 THEN 40 ELSE 0 END)
       + (CASE WHEN visibility > 8000 THEN 30 ELSE 0 END)
       + (CASE WHEN condition_main IN ('Clear', 'Clouds') THEN 30 ELSE 0 END) AS INTEGER) AS leisure_points,
    CAST(CASE WHEN city IN ('Rio de Janeiro', 'San Francisco', 'Barcelona', 'Puerto Princesa', 'Dubai',
                            'Cape Town', 'Sydney', 'Bali', 'Malé') THEN
           CASE WHEN condition_main IN ('Rain', 'Thunderstorm')
                THEN least(20, (CASE WHEN temperature >= 27 AND temperature <= 32 THEN 50 ELSE 0 END)
                             + (CASE WHEN wind_speed < 4.5 THEN 20 ELSE 0 END)
                             + (CASE WHEN condition_main = 'Clear' THEN 30 ELSE 0 END))
                ELSE (CASE WHEN temperature >= 27 AND temperature <= 32 THEN 50 ELSE 0 END)
                   + (CASE WHEN wind_speed < 4.5 THEN 20 ELSE 0 END)
                   + (CASE WHEN condition_main = 'Clear' THEN 30 ELSE 0 END) END
         END AS INTEGER) AS beach_points
  FROM summary
),
stacked AS (
  SELECT window_end, 'outdoor' AS activity, city, outdoor_points AS points FROM scored
  UNION ALL SELECT window_end, 'leisure', city, leisure_points FROM scored
  UNION ALL SELECT window_end, 'beach', city, beach_points FROM scored
),
best AS (SELECT window_end, activity, max(points) AS points FROM stacked WHERE points IS NOT NULL GROUP BY ALL)
SELECT s.window_end, s.activity, s.city, s.points, CAST(s.points AS VARCHAR) || '%' AS score
FROM stacked s JOIN best b USING (window_end, activity, points)
