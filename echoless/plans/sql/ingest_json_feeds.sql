SELECT feed, partition_id, msg_offset, arrival_time, record_key, key_source, payload FROM records
