SELECT
    l.topic_name, l.partition_id, l.created_at, l.msg_offset,
    max(m.msg_offset) AS head_offset,
    max(m.msg_offset) - l.msg_offset AS offset_lag
FROM offset_log AS l
LEFT JOIN messages AS m
    ON m.topic = l.topic_name AND m.partition_id = l.partition_id AND m.arrival_time <= l.created_at
GROUP BY l.topic_name, l.partition_id, l.created_at, l.msg_offset
