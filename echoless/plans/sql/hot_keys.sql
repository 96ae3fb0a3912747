SELECT
    row_number() OVER (ORDER BY sum(n) DESC, record_key)::INTEGER AS place,
    record_key,
    sum(n)::BIGINT AS records,
    sum(n) / sum(sum(n)) OVER () AS share,
    max(n) AS peak_minute_records
FROM (SELECT record_key, count(*) AS n FROM records GROUP BY record_key, arrival_ms // 60000)
GROUP BY record_key
QUALIFY place <= 20
