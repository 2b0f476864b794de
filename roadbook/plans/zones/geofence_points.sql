WITH RECURSIVE $zone_points
SELECT * FROM zone_points
