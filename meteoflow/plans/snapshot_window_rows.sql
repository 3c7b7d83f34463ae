-- Readings in the latest 15-minute map window, both ends included.
WITH anchor AS (SELECT (max("timestamp") // 900) * 900 AS hi FROM readings)
SELECT r.*, make_timestamp(anchor.hi * 1000000) AS window_end
FROM readings r, anchor
WHERE r."timestamp" >= anchor.hi - 900 AND r."timestamp" <= anchor.hi
