-- Observation rows as CSV text fields; NULL prints as empty text.
SELECT coalesce(CAST(city AS VARCHAR), '') AS city,
       coalesce(CAST(country AS VARCHAR), '') AS country,
       coalesce(CAST(temperature AS VARCHAR), '') AS temperature,
       coalesce(CAST(feels_like AS VARCHAR), '') AS feels_like,
       coalesce(CAST(humidity AS VARCHAR), '') AS humidity,
       coalesce(CAST(wind_speed AS VARCHAR), '') AS wind_speed,
       coalesce(CAST(visibility AS VARCHAR), '') AS visibility,
       coalesce(CAST(cloudiness AS VARCHAR), '') AS cloudiness,
       coalesce(CAST(condition_main AS VARCHAR), '') AS condition_main,
       coalesce(CAST(condition_desc AS VARCHAR), '') AS condition_desc,
       coalesce(CAST(timestamp_readable AS VARCHAR), '') AS timestamp_readable
FROM readings
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
