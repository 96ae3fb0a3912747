SELECT * EXCLUDE (event_ms, turn)
FROM numbered_events
QUALIFY turn = max(turn) OVER (PARTITION BY auth_id)
