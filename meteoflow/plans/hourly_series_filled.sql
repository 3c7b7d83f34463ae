-- Hourly means per place. Gaps and missing values of up to 24 hours lie on a line between their neighbours.
WITH hours AS (
  SELECT city, "timestamp" // 3600 AS h, count(*) AS n,
         avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY city, h
),
followed AS (SELECT city, h, lead(h) OVER (PARTITION BY city ORDER BY h) AS following FROM hours),
grid AS (SELECT city, unnest(range(h, CASE WHEN following - h <= 24 THEN following ELSE h + 1 END)) AS h FROM followed),
measured AS (
  UNPIVOT (SELECT city, h, temperature, humidity, wind_speed FROM hours)
  ON temperature, humidity, wind_speed INTO NAME measure VALUE v
),
asked AS (SELECT city, h, unnest(['temperature', 'humidity', 'wind_speed']) AS measure FROM grid),
lower_end AS (
  SELECT a.*, m.h AS h0, m.v AS v0
  FROM asked a ASOF LEFT JOIN measured m ON a.city = m.city AND a.measure = m.measure AND a.h >= m.h
),
both_ends AS (
  SELECT a.*, m.h AS h1, m.v AS v1
  FROM lower_end a ASOF LEFT JOIN measured m ON a.city = m.city AND a.measure = m.measure AND a.h <= m.h
),
filled AS (
  SELECT city, h, measure, h0 < h AND h1 - h0 <= 24 AS on_line,
         CASE WHEN h0 = h THEN v0 WHEN h1 - h0 <= 24 THEN v0 + (v1 - v0) * (h - h0) / (h1 - h0) END AS v
  FROM both_ends
)
SELECT f.city, make_timestamp(f.h * 3600000000) AS hour, coalesce(any_value(n), 0) AS readings,
       max(v) FILTER (WHERE measure = 'temperature') AS temperature,
       max(v) FILTER (WHERE measure = 'humidity') AS humidity,
       max(v) FILTER (WHERE measure = 'wind_speed') AS wind_speed,
       coalesce(bool_or(on_line) FILTER (WHERE measure = 'temperature'), false) AS temperature_filled
FROM filled f LEFT JOIN hours USING (city, h)
GROUP BY f.city, f.h
