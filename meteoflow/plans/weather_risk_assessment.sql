-- The risk report per place.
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
vol AS (
  SELECT city,
         CAST((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(temperature))) + (10000 * count(temperature))) % (10000 * count(temperature)))) // (10000 * count(temperature))) + (CASE WHEN 2 * ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(temperature))) + (10000 * count(temperature))) % (10000 * count(temperature))) > (10000 * count(temperature)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(temperature))) + (10000 * count(temperature))) % (10000 * count(temperature))) = (10000 * count(temperature)) AND (((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(temperature AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(temperature))) + (10000 * count(temperature))) % (10000 * count(temperature)))) // (10000 * count(temperature))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 AS avg_temp,
         round_even(stddev_samp(temperature) * 100.0, 0) / 100.0 AS temp_volatility,
         CAST((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(humidity))) + (10000 * count(humidity))) % (10000 * count(humidity)))) // (10000 * count(humidity))) + (CASE WHEN 2 * ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(humidity))) + (10000 * count(humidity))) % (10000 * count(humidity))) > (10000 * count(humidity)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(humidity))) + (10000 * count(humidity))) % (10000 * count(humidity))) = (10000 * count(humidity)) AND (((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(humidity AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(humidity))) + (10000 * count(humidity))) % (10000 * count(humidity)))) // (10000 * count(humidity))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 AS avg_humidity,
         round_even(stddev_samp(humidity) * 100.0, 0) / 100.0 AS humidity_volatility,
         CAST((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(wind_speed))) + (10000 * count(wind_speed))) % (10000 * count(wind_speed)))) // (10000 * count(wind_speed))) + (CASE WHEN 2 * ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(wind_speed))) + (10000 * count(wind_speed))) % (10000 * count(wind_speed))) > (10000 * count(wind_speed)) THEN 1 WHEN 2 * ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(wind_speed))) + (10000 * count(wind_speed))) % (10000 * count(wind_speed))) = (10000 * count(wind_speed)) AND (((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) - ((((CAST(sum(CAST(wind_speed AS DECIMAL(18, 6))) * 1000000 AS HUGEINT)) % (10000 * count(wind_speed))) + (10000 * count(wind_speed))) % (10000 * count(wind_speed)))) // (10000 * count(wind_speed))) % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 AS avg_wind,
         round_even(stddev_samp(wind_speed) * 100.0, 0) / 100.0 AS wind_volatility,
         count(*) AS data_points
  FROM clean GROUP BY city
),
ctx AS (
  SELECT sum(CAST(wind_volatility AS DECIMAL(20, 2))) AS wind_sum, count(wind_volatility) AS wind_n, median(temp_volatility) AS temp_median,
         median(humidity_volatility) AS humidity_median
  FROM vol
),
risk AS (
  SELECT vol.*,
         CASE WHEN CAST(wind_volatility AS DECIMAL(20, 2)) * wind_n > wind_sum THEN 'red' ELSE 'green' END AS wind_risk,
         CASE WHEN temp_volatility IS NULL THEN NULL WHEN temp_volatility > temp_median THEN 'high' ELSE 'low' END AS temp_risk,
         CASE WHEN humidity_volatility IS NULL THEN NULL WHEN humidity_volatility > humidity_median THEN 'high' ELSE 'low' END AS humidity_risk,
         CASE WHEN raw < 0 THEN 0.0 WHEN raw > 100 THEN 100.0 ELSE raw END AS predictability_score
  FROM (SELECT *, 100.0 - (10.0 * temp_volatility + 0.5 * humidity_volatility + 5.0 * wind_volatility) AS raw FROM vol) vol, ctx
)
SELECT city, avg_temp, temp_volatility, avg_humidity, humidity_volatility, avg_wind, wind_volatility, data_points,
       wind_risk, temp_risk, humidity_risk, predictability_score, CASE WHEN predictability_score > 70 THEN 'darkgreen' WHEN predictability_score > 50 THEN 'orange' ELSE 'red' END AS band
FROM risk
