SELECT record_key, arrival_time + INTERVAL 300 SECONDS AS expires_at
FROM survivors
WHERE expires_at > (SELECT max(arrival_time) FROM records)
