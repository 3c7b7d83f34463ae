-- Places in order of first appearance by (time, seq), untimed rows last.
WITH firsts AS (
  SELECT city, min({'n': "timestamp" IS NULL, 't': "timestamp", 's': seq}) AS k
  FROM readings WHERE city IS NOT NULL GROUP BY city
)
SELECT row_number() OVER (ORDER BY k) AS position, city,
       make_timestamp(k.t * 1000000) AS first_event_time, k.s AS first_seq
FROM firsts
