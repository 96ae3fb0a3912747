SELECT
    DATE '1970-01-01' + day::INTEGER AS run_day,
    count(*) AS records,
    count(*) FILTER (NOT is_duplicate) AS survivors,
    count(*) FILTER (kept.arrival_ms < day * 86400000) AS dropped_by_carried,
    count(*) FILTER (NOT is_duplicate AND arrival_ms + 300000 > (day + 1) * 86400000)
        AS open_windows
FROM (SELECT *, arrival_ms // 86400000 AS day FROM decisions)
GROUP BY day
