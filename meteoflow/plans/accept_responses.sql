-- API responses with status 200 and a non-empty JSON object body.
SELECT response_id, place_id, requested_city, timezone('UTC', requested_at) AS requested_at, body
FROM api_responses
WHERE status = 200 AND CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_array_length(json_keys(body)) > 0 ELSE false END
