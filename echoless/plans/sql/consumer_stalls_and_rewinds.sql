WITH
steps AS (
    SELECT
        *,
        lag(created_at) OVER entries AS before_at,
        lag(msg_offset) OVER entries AS before_offset
    FROM (SELECT DISTINCT * FROM offset_log)
    WINDOW entries AS (PARTITION BY topic_name, partition_id ORDER BY created_at, msg_offset)
),
runs AS (
    SELECT *, count(*) FILTER (msg_offset <> before_offset) OVER entries AS run
    FROM steps
    WINDOW entries AS (PARTITION BY topic_name, partition_id ORDER BY created_at, msg_offset)
)
SELECT
    topic_name, partition_id, 'rewind' AS kind, before_at AS started_at, created_at AS ended_at,
    before_offset AS from_offset, msg_offset AS to_offset
FROM steps
WHERE msg_offset < before_offset
UNION ALL
SELECT topic_name, partition_id, 'stall', min(created_at), max(created_at), msg_offset, msg_offset
FROM runs
GROUP BY topic_name, partition_id, run, msg_offset
HAVING epoch_ms(max(created_at)) - epoch_ms(min(created_at)) >= 300000
