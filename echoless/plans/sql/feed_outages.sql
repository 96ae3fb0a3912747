WITH gaps AS (
    SELECT
        feed,
        lag(arrival_time) OVER (PARTITION BY feed ORDER BY arrival_time) AS silent_from,
        arrival_time AS silent_until,
        epoch_ms(silent_until) - epoch_ms(silent_from) AS silent_ms
    FROM messages
    QUALIFY silent_ms >= 600000
)
SELECT g.*, count(m.feed) AS other_feed_messages
FROM gaps AS g
LEFT JOIN messages AS m
    ON m.feed <> g.feed AND m.arrival_time > g.silent_from AND m.arrival_time < g.silent_until
GROUP BY ALL
