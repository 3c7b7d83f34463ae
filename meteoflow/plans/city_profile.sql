-- Mean temperature, humidity, wind and visibility per place, 1 decimal.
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
profile AS (
  SELECT city,
         CAST((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(temperature))) + (100000 * count(temperature))) % (100000 * count(temperature)))) // (100000 * count(temperature))) + (CASE WHEN 2 * ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(temperature))) + (100000 * count(temperature))) % (100000 * count(temperature))) > (100000 * count(temperature)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(temperature))) + (100000 * count(temperature))) % (100000 * count(temperature))) = (100000 * count(temperature)) AND (((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(temperature))) + (100000 * count(temperature))) % (100000 * count(temperature)))) // (100000 * count(temperature))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 10.0 AS avg_temp,
         CAST((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(humidity))) + (100000 * count(humidity))) % (100000 * count(humidity)))) // (100000 * count(humidity))) + (CASE WHEN 2 * ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(humidity))) + (100000 * count(humidity))) % (100000 * count(humidity))) > (100000 * count(humidity)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(humidity))) + (100000 * count(humidity))) % (100000 * count(humidity))) = (100000 * count(humidity)) AND (((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(humidity))) + (100000 * count(humidity))) % (100000 * count(humidity)))) // (100000 * count(humidity))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 10.0 AS avg_humidity,
         CAST((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(wind_speed))) + (100000 * count(wind_speed))) % (100000 * count(wind_speed)))) // (100000 * count(wind_speed))) + (CASE WHEN 2 * ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(wind_speed))) + (100000 * count(wind_speed))) % (100000 * count(wind_speed))) > (100000 * count(wind_speed)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(wind_speed))) + (100000 * count(wind_speed))) % (100000 * count(wind_speed))) = (100000 * count(wind_speed)) AND (((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(wind_speed))) + (100000 * count(wind_speed))) % (100000 * count(wind_speed)))) // (100000 * count(wind_speed))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 10.0 AS avg_wind,
         CAST((((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(visibility))) + (100000 * count(visibility))) % (100000 * count(visibility)))) // (100000 * count(visibility))) + (CASE WHEN 2 * ((((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(visibility))) + (100000 * count(visibility))) % (100000 * count(visibility))) > (100000 * count(visibility)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(visibility))) + (100000 * count(visibility))) % (100000 * count(visibility))) = (100000 * count(visibility)) AND (((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(visibility AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (100000 * count(visibility))) + (100000 * count(visibility))) % (100000 * count(visibility)))) // (100000 * count(visibility))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 10.0 AS avg_visibility
  FROM clean GROUP BY city
)
SELECT * FROM profile
