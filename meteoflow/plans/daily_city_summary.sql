-- Per place and UTC day: counts, temperatures, humidity, wind and top condition.
WITH r AS (
  SELECT *, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
),
cond AS (
  SELECT city, day, condition_main,
         row_number() OVER (PARTITION BY city, day ORDER BY count(*) DESC, condition_main) AS rn
  FROM r WHERE condition_main IS NOT NULL GROUP BY city, day, condition_main
),
agg AS (
  SELECT city, day, count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
         avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind
  FROM r GROUP BY city, day
)
SELECT agg.*, cond.condition_main AS top_condition
FROM agg LEFT JOIN cond ON agg.city = cond.city AND agg.day = cond.day AND cond.rn = 1
