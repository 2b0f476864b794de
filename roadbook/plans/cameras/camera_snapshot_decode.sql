WITH snapshots AS (
    SELECT DISTINCT
        id,
        camera_id,
        coalesce(snapshot_b64, '') = '' AS is_missing,
        CASE WHEN regexp_full_match(snapshot_b64, '[A-Za-z0-9+/]+={0,2}') AND length(snapshot_b64) % 4 = 0
            THEN from_base64(snapshot_b64) END AS image
    FROM traffic_data
    WHERE id IS NOT NULL AND camera_id IS NOT NULL
)
SELECT
    camera_id,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) - n_missing - count(image) AS n_broken,
    count(image) AS n_images,
    count(DISTINCT image) AS n_distinct_images,
    coalesce(sum(octet_length(image)), 0)::BIGINT AS total_bytes
FROM snapshots
GROUP BY camera_id
