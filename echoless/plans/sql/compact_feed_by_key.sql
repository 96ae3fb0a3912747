SELECT
    partition_id,
    lower(hex(msg_key)) AS key_hex,
    msg_offset,
    octet_length(msg_value) AS value_bytes
FROM feed_a
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY partition_id, msg_key)
    AND msg_value IS NOT NULL
