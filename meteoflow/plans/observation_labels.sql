-- Seven-line marker label of each live map row; a missing value prints as empty text.
WITH anchor AS (SELECT (max("timestamp") // 900) * 900 AS hi FROM readings),
win AS (
  SELECT r.* FROM readings r, anchor
  WHERE r."timestamp" >= anchor.hi - 900 AND r."timestamp" <= anchor.hi
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, seq DESC) AS rn FROM win
)
SELECT city, seq,
       coalesce(city, '') || ', ' || coalesce(country, '') || chr(10)
       || 'Temp: ' || coalesce(CAST(temperature AS VARCHAR), '') || '°C' || chr(10)
       || 'Feels Like: ' || coalesce(CAST(feels_like AS VARCHAR), '') || '°C' || chr(10)
       || 'Weather: ' || coalesce(condition_desc, '') || chr(10)
       || 'Humidity: ' || coalesce(CAST(humidity AS VARCHAR), '') || '%' || chr(10)
       || 'Wind: ' || coalesce(CAST(wind_speed AS VARCHAR), '') || ' m/s' || chr(10)
       || 'Time: ' || coalesce(timestamp_readable, '') AS label
FROM ranked
WHERE rn = 1
