-- Readings in the trailing 30-minute scoring window, end excluded.
WITH anchor AS (SELECT (max("timestamp") // 300) * 300 AS hi FROM readings)
SELECT r.*, make_timestamp(anchor.hi * 1000000) AS window_end
FROM readings r, anchor
WHERE r."timestamp" >= anchor.hi - 1800 AND r."timestamp" < anchor.hi
