-- History with numbers, times and missing values typed.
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
)
SELECT * FROM typed
