WITH $message_bodies,
expected AS (
    SELECT topic, unnest(string_split(keys, ' ')) AS json_key, true AS is_expected
    FROM (VALUES
        ('vehicle_data', 'id deviceId timestamp location speed direction make model year fuelType'),
        ('gps_data', 'id deviceId timestamp speed direction latitude longitude vehicleType'),
        ('traffic_data', 'id deviceId cameraId location timestamp snapshot'),
        ('weather_data', 'id timestamp temperature weatherCondition windSpeed humidity airQualityIndex'),
        ('emergency_data', 'id deviceId incidentId type timestamp location status description'),
        ('failures_data', 'id deviceId incidentId type timestamp location description num_failures')
    ) AS schemas(topic, keys)
),
sent AS (SELECT topic, appended_at, body, unnest(list_distinct(json_keys(body))) AS json_key FROM message_bodies)
SELECT
    topic,
    json_key,
    CASE json_type(body, '/' || json_key)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'decimal'
        ELSE coalesce(lower(json_type(body, '/' || json_key)), 'absent')
    END AS json_kind,
    coalesce(is_expected, false) AS in_schema,
    count(appended_at) AS n_messages,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM sent
FULL JOIN expected USING (topic, json_key)
GROUP BY ALL
