-- Newest reading per place for every closed 15-minute map window (both ends included).
WITH r AS (SELECT * FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL),
assigned AS (
  SELECT r.*, ("timestamp" // 900) * 900 AS s FROM r
  UNION ALL
  SELECT r.*, ("timestamp" // 900) * 900 - 900 AS s FROM r WHERE "timestamp" % 900 = 0
),
closed AS (
  SELECT make_timestamp((max("timestamp") - 600) * 1000000) AS limit_end
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s, city ORDER BY "timestamp" DESC, seq DESC) AS rn FROM assigned
)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 900) * 1000000) AS window_end,
       city, latitude, longitude, temperature, feels_like, humidity, wind_speed, visibility,
       condition_main, condition_desc, country, cloudiness, "timestamp", timestamp_readable, seq,
       CASE WHEN condition_main IN ('Rain', 'Thunderstorm', 'Snow') THEN 'red'
            WHEN condition_main IN ('Clouds', 'Mist') THEN 'orange'
            ELSE 'green' END AS colour
FROM ranked, closed
WHERE rn = 1 AND make_timestamp((s + 900) * 1000000) <= limit_end
