-- Temperature and humidity series of the first three places to appear.
WITH first3 AS (
  SELECT city FROM readings WHERE city IS NOT NULL
  GROUP BY city
  ORDER BY min({'n': "timestamp" IS NULL, 't': "timestamp", 's': seq})
  LIMIT 3
)
SELECT row_number() OVER (ORDER BY "timestamp", city, seq) AS position, city, seq,
       make_timestamp("timestamp" * 1000000) AS event_time, timestamp_readable, temperature, humidity,
       CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour_of_day
FROM readings
WHERE city IN (SELECT city FROM first3) AND "timestamp" IS NOT NULL
