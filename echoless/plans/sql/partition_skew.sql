SELECT
    topic,
    partition_id,
    count(*) AS messages,
    count(*) - count(msg_key) AS keyless,
    count(*) - count(msg_value) AS tombstones,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS distinct_keys,
    max(key_messages) AS top_key_messages,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_id, msg_key) AS key_messages
    FROM messages
)
GROUP BY topic, partition_id
