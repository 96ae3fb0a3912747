WITH
steps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY record_key ORDER BY turn) AS gap_ms
    FROM records
),
numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 60000) OVER (PARTITION BY record_key ORDER BY turn) AS burst
    FROM steps
)
SELECT
    record_key,
    min(arrival_time) AS started_at,
    max(arrival_time) AS ended_at,
    count(*) AS records,
    count(*) FILTER (feed = 'a') AS a_records
FROM numbered
GROUP BY record_key, burst
HAVING count(*) >= 3
