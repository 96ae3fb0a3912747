SELECT feed, partition_id, msg_offset, record_key, arrival_time
FROM records AS r
ANTI JOIN records AS m
    ON m.record_key = r.record_key
    AND m.feed <> r.feed
    AND abs(m.arrival_ms - r.arrival_ms) <= 60000
