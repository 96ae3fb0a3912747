SELECT
    feed, partition_id, msg_offset, record_key,
    if(key_source = 'default', 'keyless', 'other_id') AS reason,
    auth_id,
    kept.auth_id AS kept_auth_id
FROM decisions
WHERE is_duplicate AND (key_source = 'default' OR auth_id <> kept.auth_id)
