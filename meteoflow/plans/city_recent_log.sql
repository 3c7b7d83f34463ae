-- Each place's 20 newest readings by (time, seq), numbered oldest first.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY "timestamp", seq) AS INTEGER) AS position,
       seq, timestamp_readable, temperature, humidity, wind_speed
FROM ranked WHERE rn <= 20
