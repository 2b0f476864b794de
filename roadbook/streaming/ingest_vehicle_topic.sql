WITH $vehicle_messages
SELECT * EXCLUDE (arrival, has_id) FROM vehicle_messages
