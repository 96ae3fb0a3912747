SELECT
    feed, partition_id, msg_offset, record_key, is_duplicate,
    kept.feed AS kept_feed,
    kept.partition_id AS kept_partition_id,
    kept.msg_offset AS kept_offset,
    kept.arrival_time + INTERVAL 300 SECONDS AS valid_until
FROM decisions
