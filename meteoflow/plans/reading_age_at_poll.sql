-- Newest reading of a place at or before each poll, and its age in seconds.
WITH heard AS (
  SELECT city, "timestamp" AS t, arg_max({'temp': temperature, 'main': condition_main}, seq) AS r
  FROM readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY city, "timestamp"
),
polls AS (SELECT *, epoch(requested_at) AS e FROM api_responses)
SELECT response_id, place_id, requested_city, requested_at,
       make_timestamp(t * 1000000) AS reading_at,
       CAST(floor(e) AS BIGINT) - t AS age_seconds,
       r.temp AS temperature, r.main AS condition_main
FROM polls ASOF LEFT JOIN heard ON polls.requested_city = heard.city AND polls.e >= heard.t
