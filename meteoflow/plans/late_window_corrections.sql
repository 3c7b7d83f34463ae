-- Windows that late readings changed after they were published: then and now.
WITH timed AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS closed
  FROM readings WHERE "timestamp" IS NOT NULL
),
slid AS (
  SELECT *, 300 * unnest(range("timestamp" // 300 + 1, "timestamp" // 300 + 7)) AS ends FROM timed WHERE city IS NOT NULL
),
marked AS (SELECT *, coalesce(ends <= closed, false) AS late FROM slid),
summary AS (
  SELECT ends, city, count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE NOT late) AS on_time,
         avg(temperature) AS temperature, CAST(avg(humidity) AS DOUBLE) AS humidity, max(wind_speed) AS wind_speed,
         arg_max(condition_main, {'t': "timestamp", 's': seq}) FILTER (WHERE condition_main IS NOT NULL) AS condition_main,
         avg(temperature) FILTER (WHERE NOT late) AS t, avg(humidity) FILTER (WHERE NOT late) AS h,
         arg_max(condition_main, {'t': "timestamp", 's': seq}) FILTER (WHERE condition_main IS NOT NULL AND NOT late) AS c
  FROM marked GROUP BY ends, city HAVING late_rows > 0
),
flagged AS (
  SELECT *,
    CASE WHEN on_time = 0 THEN NULL WHEN c IN ('Rain', 'Thunderstorm', 'Snow') THEN 'Severe Weather'
         WHEN t > 28 THEN 'Hot' WHEN t < 18 THEN 'Cold' WHEN t <= 28 AND h > 75 THEN 'Humid' ELSE 'Comfortable' END AS published_flag,
    CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'Severe Weather'
         WHEN temperature > 28 THEN 'Hot' WHEN temperature < 18 THEN 'Cold'
         WHEN temperature <= 28 AND humidity > 75 THEN 'Humid' ELSE 'Comfortable' END AS flag
  FROM summary
)
SELECT make_timestamp(ends * 1000000) AS window_end, city, late_rows, published_flag, t AS published_temperature,
       flag, temperature, humidity, wind_speed, condition_main, flag IS DISTINCT FROM published_flag AS flag_changed
FROM flagged
