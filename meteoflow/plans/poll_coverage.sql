-- Whether readings arrive under each polled place name.
WITH r AS (
  SELECT city, count(*) AS n, max("timestamp") AS last FROM readings WHERE city IS NOT NULL GROUP BY city
)
SELECT p.place_id, p.query_name, p.active, coalesce(r.n, 0) AS readings,
       make_timestamp(r.last * 1000000) AS last_event_time, coalesce(r.n, 0) = 0 AS silent
FROM places p LEFT JOIN r ON p.query_name = r.city
