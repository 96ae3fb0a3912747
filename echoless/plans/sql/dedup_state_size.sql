SELECT
    to_timestamp(minute * 60) AS at_time,
    count(*) AS live_keys,
    sum(strlen(record_key))::BIGINT AS key_bytes
FROM (SELECT record_key, (arrival_ms + 59999) // 60000 + unnest(range(5)) AS minute FROM survivors)
GROUP BY minute
