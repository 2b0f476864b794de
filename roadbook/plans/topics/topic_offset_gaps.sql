SELECT
    topic,
    partition_no,
    lag(offset_no) OVER w + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    lag(appended_at) OVER w AS before_at,
    appended_at AS after_at
FROM topic_messages
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
