WITH vehicles AS (FROM vehicle_data),
$flat_vehicles
SELECT * FROM flat_vehicles
