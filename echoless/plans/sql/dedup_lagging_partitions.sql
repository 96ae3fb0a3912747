SELECT feed, partition_id, msg_offset, record_key, arrival_time FROM survivors
