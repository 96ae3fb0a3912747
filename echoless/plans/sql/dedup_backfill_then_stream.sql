SELECT
    feed, partition_id, msg_offset, record_key,
    if(arrival_time < TIMESTAMPTZ '2025-03-12 00:00:00+00', 'backfill', 'stream') AS phase
FROM survivors
