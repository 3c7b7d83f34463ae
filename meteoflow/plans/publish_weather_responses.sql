-- Accepted documents as topic records keyed by the returned place name.
SELECT response_id,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN encode(body ->> '$.name') END AS key,
       encode(body) AS value
FROM api_responses
WHERE status = 200 AND CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_array_length(json_keys(body)) > 0 ELSE false END
