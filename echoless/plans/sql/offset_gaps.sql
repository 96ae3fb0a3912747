SELECT
    topic,
    partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1
        AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing
FROM (FROM feed_a UNION ALL FROM feed_b UNION ALL FROM load_feed)
QUALIFY missing > 0
