SELECT
    topic AS topic_name,
    partition_id,
    max(msg_offset) AS msg_offset,
    to_timestamp((epoch_ms(arrival_time) // 60000 + 1) * 60) AS created_at
FROM messages
GROUP BY ALL
