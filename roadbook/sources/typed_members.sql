-- The message bodies with their top-level strings and numbers as two maps.
typed_members AS (
    SELECT
        *,
        map_from_entries([
            (key, body ->> key) FOR key IN list_distinct(json_keys(body)) IF json_type(body, key) = 'VARCHAR'
        ]) AS texts,
        map_from_entries([
            (key, TRY_CAST((body -> key)::VARCHAR AS DOUBLE)) FOR key IN list_distinct(json_keys(body))
        ]) AS numbers
    FROM message_bodies
)
