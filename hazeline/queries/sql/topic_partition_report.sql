WITH keys AS (
    SELECT msg_partition, msg_key, count(*) AS n, count(*) OVER (PARTITION BY msg_key) AS homes
    FROM topic_messages
    WHERE msg_key IS NOT NULL
    GROUP BY msg_partition, msg_key
), key_figures AS (
    SELECT msg_partition, count(*) AS keys, count(*) FILTER (homes > 1) AS shared,
        first(msg_key ORDER BY n DESC, msg_key) AS top_key, max(n) AS top_n
    FROM keys
    GROUP BY msg_partition
)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    coalesce(keys, 0) AS distinct_keys, coalesce(shared, 0) AS shared_keys, top_key,
    coalesce(top_n, 0) AS top_key_messages
FROM topic_messages LEFT JOIN key_figures USING (msg_partition)
GROUP BY ALL
