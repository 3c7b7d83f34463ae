-- Wind against humidity of the first three places to appear.
WITH first3 AS (
  SELECT city FROM readings WHERE city IS NOT NULL
  GROUP BY city
  ORDER BY min({'n': "timestamp" IS NULL, 't': "timestamp", 's': seq})
  LIMIT 3
)
SELECT seq, city, wind_speed, humidity FROM readings WHERE city IN (SELECT city FROM first3)
