-- Per place asked for: requests, useful answers, errors and the last useful answer.
WITH r AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_array_length(json_keys(body)) > 0 ELSE false END AND status = 200 AS acc FROM api_responses)
SELECT place_id,
       count(*) AS requests,
       count_if(acc) AS accepted,
       count_if(status BETWEEN 400 AND 499) AS client_errors,
       count_if(status BETWEEN 500 AND 599) AS server_errors,
       count_if(acc) / count(*) AS accept_ratio,
       timezone('UTC', max(requested_at) FILTER (WHERE acc)) AS last_accepted_at
FROM r
GROUP BY place_id
