SELECT partition_id, msg_offset, arrival_time, octet_length(msg_value) AS value_bytes
FROM feed_a
QUALIFY min(arrival_time) OVER (PARTITION BY partition_id ORDER BY msg_offset DESC)
    >= TIMESTAMPTZ '2025-03-12 00:00:00+00'
