SELECT *
FROM auth_archive
WHERE epoch_ms(processed_time) + ttl_seconds * 1000 > epoch_ms(TIMESTAMPTZ '2025-03-12 00:00:00+00')
