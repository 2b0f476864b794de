WITH $message_bodies
SELECT
    topic,
    partition_no,
    offset_no,
    CASE
        WHEN topic NOT IN (
            'vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data', 'failures_data'
        ) THEN 'unknown_topic'
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN json_type(body, 'id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
        WHEN topic <> 'weather_data' AND json_type(body, 'deviceId') IS DISTINCT FROM 'VARCHAR'
            AND json_type(body, 'deviceID') IS DISTINCT FROM 'VARCHAR' THEN 'no_device'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN list_bool_or([json_type(body, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                FOR k IN ['speed', 'latitude', 'longitude', 'temperature', 'windSpeed']])
            OR list_bool_or([json_type(body, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                FOR k IN ['year', 'humidity', 'airQualityIndex', 'num_failures']]) THEN 'bad_number'
    END AS reason
FROM message_bodies
WHERE reason IS NOT NULL
