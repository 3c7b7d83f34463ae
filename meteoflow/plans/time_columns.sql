-- UTC time columns derived from each reading's Unix time.
SELECT seq,
       make_timestamp("timestamp" * 1000000) AS event_time,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS readable,
       CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour,
       CAST(isodow(make_timestamp("timestamp" * 1000000)) - 1 AS INTEGER) AS day_of_week,
       make_timestamp(("timestamp" // 300) * 300 * 1000000) AS floor_5min,
       make_timestamp(("timestamp" // 900) * 900 * 1000000) AS floor_15min
FROM readings
