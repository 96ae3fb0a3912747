WITH framed AS (
    SELECT
        topic,
        to_timestamp(epoch_ms(arrival_time) // 3600000 * 3600) AS hour_start,
        ('0x' || substr(hex(msg_value), 3, 8))::BIGINT AS schema_id
    FROM avro_feed
    WHERE hex(msg_value) LIKE '00________%'
)
SELECT
    topic, hour_start, schema_id, subject_name, schema_version,
    count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS share
FROM framed
LEFT JOIN schema_registry USING (schema_id)
GROUP BY topic, hour_start, schema_id, subject_name, schema_version
