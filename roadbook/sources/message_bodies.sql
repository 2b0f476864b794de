-- Every message with its JSON object as body, if it has one, and the time in that body.
message_bodies AS (
    SELECT
        *,
        TRY_CAST(CASE
            WHEN regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\dT[\d:.]+') THEN (body ->> 'timestamp') || 'Z'
            WHEN regexp_matches(body ->> 'timestamp', '^\d{4}-\d\d-\d\dT') THEN body ->> 'timestamp'
        END AS TIMESTAMPTZ) AS event_time
    FROM (
        SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM topic_messages)
    )
)
