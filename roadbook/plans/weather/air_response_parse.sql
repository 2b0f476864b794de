WITH $service_answers
SELECT response_id, device_id, requested_at, air_quality_index
FROM service_answers
WHERE service = 'air' AND succeeded
