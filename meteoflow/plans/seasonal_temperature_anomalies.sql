-- Daily mean temperature per place against the mean and spread of its history for the month.
WITH typed AS (
  SELECT
    CASE WHEN city = '' THEN NULL ELSE city END AS city,
    CASE WHEN country = '' THEN NULL ELSE country END AS country,
    CASE WHEN temperature IS NULL OR temperature IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(temperature AS DOUBLE) END AS temperature,
    CASE WHEN feels_like IS NULL OR feels_like IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(feels_like AS DOUBLE) END AS feels_like,
    CASE WHEN humidity IS NULL OR humidity IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(humidity AS DOUBLE) END AS humidity,
    CASE WHEN wind_speed IS NULL OR wind_speed IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(wind_speed AS DOUBLE) END AS wind_speed,
    CASE WHEN visibility IS NULL OR visibility IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(visibility AS DOUBLE) END AS visibility,
    CASE WHEN cloudiness IS NULL OR cloudiness IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE CAST(cloudiness AS DOUBLE) END AS cloudiness,
    CASE WHEN condition_main = '' THEN NULL ELSE condition_main END AS condition_main,
    CASE WHEN condition_desc = '' THEN NULL ELSE condition_desc END AS condition_desc,
    CASE WHEN timestamp_readable IS NULL OR timestamp_readable IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL
         ELSE strptime(timestamp_readable, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM weather_history
),
clean AS (
  SELECT DISTINCT * FROM typed WHERE city IS NOT NULL AND country IS NOT NULL AND temperature IS NOT NULL AND feels_like IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND visibility IS NOT NULL AND cloudiness IS NOT NULL AND condition_main IS NOT NULL AND condition_desc IS NOT NULL AND event_time IS NOT NULL
),
days AS (
  SELECT city, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, avg(temperature) AS day_temp
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
),
normals AS (
  SELECT city, month(event_time) AS m, count(*) AS n, avg(temperature) AS t, stddev_samp(temperature) AS s FROM clean GROUP BY 1, 2
)
SELECT days.city, day, day_temp, coalesce(n, 0) AS normal_rows, t AS normal_temp, s AS normal_spread, day_temp - t AS anomaly,
       CASE WHEN s > 0 THEN (day_temp - t) / s END AS relative_anomaly
FROM days LEFT JOIN normals ON days.city = normals.city AND month(day) = m
