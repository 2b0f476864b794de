WITH $vehicle_messages,
vehicles AS (FROM vehicle_messages),
$flat_vehicles
SELECT * FROM flat_vehicles
