-- Mean temperature per place with a 95% normal-approximation interval.
WITH s AS (
  SELECT city, count(temperature) AS n, avg(temperature) AS m, stddev_samp(temperature) AS sd
  FROM readings WHERE city IS NOT NULL AND temperature IS NOT NULL GROUP BY city
)
SELECT city, n, m AS mean_temperature,
       CASE WHEN n >= 2 THEN m - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n >= 2 THEN m + 1.96 * sd / sqrt(n) END AS ci_high
FROM s
