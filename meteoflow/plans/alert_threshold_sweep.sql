-- Observations under each discomfort flag, for every combination of limits.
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
  SELECT *, CAST(hour(event_time) AS INTEGER) AS hour,
         CAST((CASE WHEN temperature >= 15 AND temperature <= 25 THEN 3
                    WHEN temperature >= 10 AND temperature <= 30 THEN 2 ELSE 1 END)
            + (CASE WHEN condition_main = 'Clear' THEN 2 WHEN condition_main = 'Clouds' THEN 1 ELSE 0 END) AS INTEGER) AS travel_score
  FROM (SELECT DISTINCT * FROM typed WHERE city IS NOT NULL AND country IS NOT NULL AND temperature IS NOT NULL AND feels_like IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND visibility IS NOT NULL AND cloudiness IS NOT NULL AND condition_main IS NOT NULL AND condition_desc IS NOT NULL AND event_time IS NOT NULL)
),
limits AS (
  SELECT CAST(h.i AS INTEGER) AS hot_above, CAST(c.i AS INTEGER) AS cold_below, CAST(w.i * 5 AS INTEGER) AS humid_above
  FROM range(26, 35) h(i), range(10, 21) c(i), range(12, 19) w(i)
),
flagged AS (
  SELECT hot_above, cold_below, humid_above,
         CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'severe'
              WHEN temperature > hot_above THEN 'hot'
              WHEN temperature < cold_below THEN 'cold'
              WHEN humidity > humid_above THEN 'humid' ELSE 'comfortable' END AS flag
  FROM limits, clean
)
SELECT hot_above, cold_below, humid_above,
       count(*) FILTER (WHERE flag = 'severe') AS severe,
       count(*) FILTER (WHERE flag = 'hot') AS hot,
       count(*) FILTER (WHERE flag = 'cold') AS cold,
       count(*) FILTER (WHERE flag = 'humid') AS humid,
       count(*) FILTER (WHERE flag = 'comfortable') AS comfortable
FROM flagged GROUP BY ALL
