-- Place and time pairs landed more than once, and whether the copies agree.
SELECT city, "timestamp", count(*) AS copies,
       count(DISTINCT {'a': latitude, 'b': longitude, 'c': temperature, 'd': feels_like, 'e': humidity,
                       'f': wind_speed, 'g': visibility, 'h': condition_main, 'i': condition_desc,
                       'j': country, 'k': cloudiness, 'l': timestamp_readable}) = 1 AS identical,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM readings
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY city, "timestamp"
HAVING count(*) >= 2
