SELECT
    feed, partition_id, msg_offset, auth_id,
    arrival_ms - lag(arrival_ms) OVER copies AS gap_ms,
    if(record_key = lag(record_key) OVER copies, 'ttl_passed', 'other_key') AS cause
FROM survivors
WHERE auth_id <> ''
WINDOW copies AS (PARTITION BY auth_id ORDER BY turn)
QUALIFY gap_ms IS NOT NULL
