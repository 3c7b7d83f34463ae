-- Newest reading of each place in the latest 15-minute map window, with marker colour.
WITH anchor AS (SELECT (max("timestamp") // 900) * 900 AS hi FROM readings),
win AS (
  SELECT r.*, make_timestamp(anchor.hi * 1000000) AS window_end
  FROM readings r, anchor
  WHERE r."timestamp" >= anchor.hi - 900 AND r."timestamp" <= anchor.hi
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, seq DESC) AS rn FROM win
)
SELECT city, latitude, longitude, temperature, feels_like, humidity, wind_speed, visibility,
       condition_main, condition_desc, country, cloudiness, "timestamp", timestamp_readable, seq, window_end,
       CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'red'
            WHEN condition_main IN ('Clouds', 'Mist') THEN 'orange'
            ELSE 'green' END AS colour
FROM ranked
WHERE rn = 1
