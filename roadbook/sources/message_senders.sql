-- Every message that names the device that sent it.
$message_bodies,
message_senders AS (
    SELECT
        *,
        [body ->> k FOR k IN if(topic = 'weather_data', ['id'], ['deviceId', 'deviceID'])
            IF json_type(body, k) = 'VARCHAR'][1] AS device_id
    FROM message_bodies
    WHERE device_id IS NOT NULL
)
