-- One row per place and reading time: the copy that landed last.
SELECT city, latitude, longitude, temperature, feels_like, humidity, wind_speed, visibility,
       condition_main, condition_desc, country, cloudiness, "timestamp", timestamp_readable, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY city, "timestamp" ORDER BY seq DESC) AS rn
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
)
WHERE rn = 1
