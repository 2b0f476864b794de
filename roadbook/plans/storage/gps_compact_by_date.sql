SELECT DISTINCT *, timezone('UTC', event_time)::DATE AS event_date FROM gps_data WHERE id IS NOT NULL
