SELECT
    topic,
    hour_start,
    count(*) AS n_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
    count(DISTINCT partition_no) AS n_partitions,
    max(in_partition) / count(*) AS busiest_share
FROM (
    SELECT
        *,
        date_trunc('hour', appended_at) AS hour_start,
        count(*) OVER (PARTITION BY topic, hour_start, partition_no) AS in_partition
    FROM topic_messages
)
GROUP BY topic, hour_start
