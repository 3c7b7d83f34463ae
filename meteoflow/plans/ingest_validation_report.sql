-- Daily data-quality counts of the message topic.
WITH msg AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, value,
         CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
  FROM weather_messages
),
parsed AS (
  SELECT "partition", "offset", broker_time, value, j IS NOT NULL AS valid,
         CASE WHEN json_type(j, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN j ->> '$.name' END AS city,
         CASE WHEN json_type(j, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.coord.lat' AS DOUBLE) END AS latitude,
         CASE WHEN json_type(j, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.coord.lon' AS DOUBLE) END AS longitude,
         CASE WHEN json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.main.temp' AS DOUBLE) END AS temperature,
         CASE WHEN json_type(j, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.main.feels_like' AS DOUBLE) END AS feels_like,
         CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.main.humidity' AS INTEGER) END AS humidity,
         CASE WHEN json_type(j, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.wind.speed' AS DOUBLE) END AS wind_speed,
         CASE WHEN json_type(j, '$.visibility') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.visibility' AS INTEGER) END AS visibility,
         CASE WHEN json_type(j, '$.weather[0].main') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN j ->> '$.weather[0].main' END AS condition_main,
         CASE WHEN json_type(j, '$.weather[0].description') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN j ->> '$.weather[0].description' END AS condition_desc,
         CASE WHEN json_type(j, '$.sys.country') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN j ->> '$.sys.country' END AS country,
         CASE WHEN json_type(j, '$.clouds.all') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.clouds.all' AS INTEGER) END AS cloudiness,
         CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.dt' AS BIGINT) END AS "timestamp",
         CASE WHEN json_type(j, '$.weather') = 'ARRAY' THEN json_array_length(j, '$.weather') ELSE 0 END AS n_weather
  FROM msg
),
keyed AS (
  SELECT *, CAST(timezone('UTC', broker_time) AS DATE) AS record_date,
         {'t': broker_time, 'p': "partition", 'o': "offset"} AS k
  FROM parsed
),
marked AS (SELECT *, k > min(k) OVER (PARTITION BY value) AS is_resent FROM keyed)
SELECT record_date,
       count(*) AS records,
       count_if(NOT valid) AS invalid_json,
       count_if(valid AND city IS NULL) AS no_city,
       count_if(valid AND n_weather = 0) AS no_condition,
       count_if(n_weather >= 2) AS extra_conditions,
       count_if(valid AND (temperature IS NULL OR feels_like IS NULL OR humidity IS NULL
                           OR wind_speed IS NULL OR visibility IS NULL)) AS null_measure,
       count_if(coalesce("timestamp" - epoch(broker_time) > 86400, false)) AS future_time,
       count_if(is_resent) AS resent
FROM marked
GROUP BY record_date
