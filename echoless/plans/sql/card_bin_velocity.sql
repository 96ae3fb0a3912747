SELECT
    auth_id, event_time, card_bin,
    count(*) OVER recent AS attempts,
    count(*) FILTER (status = 'DECLINED') OVER recent AS declines
FROM labelled_events
WHERE survives
WINDOW recent AS (PARTITION BY card_bin ORDER BY event_ms RANGE 299999 PRECEDING)
