SELECT incident_id, device_id, incident_type, event_time, location_json, description
FROM emergency_data
WHERE id IS NOT NULL AND incident_id IS NOT NULL AND event_time IS NOT NULL
    AND incident_status IN ('Active', 'Resolved') AND incident_type <> 'None'
QUALIFY incident_status = 'Active'
    AND row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, incident_status DESC, id DESC) = 1
