SELECT
    feed,
    to_timestamp(epoch_ms(arrival_time) // 3600000 * 3600) AS hour_start,
    count(*) AS records,
    count(*) FILTER (NOT is_duplicate) AS survivors,
    count(*) FILTER (is_duplicate AND kept.feed = feed) AS same_feed_duplicates,
    count(*) FILTER (is_duplicate AND kept.feed <> feed) AS cross_feed_duplicates,
    count(*) FILTER (is_duplicate) / count(*) AS duplicate_rate
FROM decisions
GROUP BY ALL
