WITH $service_answers
SELECT service, http_status, count(*) AS n_responses, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM service_answers
WHERE NOT succeeded
GROUP BY ALL
