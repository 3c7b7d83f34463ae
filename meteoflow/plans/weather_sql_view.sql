-- The SQL view weather equals the observation table row for row.
SELECT * FROM readings
