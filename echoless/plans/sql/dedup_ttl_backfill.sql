SELECT * EXCLUDE (event_ms, turn, survives) FROM labelled_events WHERE survives
