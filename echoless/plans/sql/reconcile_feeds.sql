SELECT
    record_key,
    if(count(DISTINCT feed) = 2, 'both', 'only_' || min(feed)) AS presence,
    count(*) FILTER (feed = 'a') AS a_records,
    count(*) FILTER (feed = 'b') AS b_records,
    min(arrival_time) FILTER (feed = 'a') AS first_a,
    min(arrival_time) FILTER (feed = 'b') AS first_b,
    epoch_ms(first_b) - epoch_ms(first_a) AS b_delay_ms
FROM records
GROUP BY record_key
