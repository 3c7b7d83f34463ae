-- Readings that arrived behind a 10-minute watermark in arrival order.
WITH t AS (SELECT seq, city, "timestamp" FROM readings WHERE "timestamp" IS NOT NULL),
w AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS wm
  FROM t
)
SELECT seq, city, make_timestamp("timestamp" * 1000000) AS event_time, make_timestamp(wm * 1000000) AS watermark,
       wm - "timestamp" AS lateness_seconds
FROM w
WHERE "timestamp" < wm
