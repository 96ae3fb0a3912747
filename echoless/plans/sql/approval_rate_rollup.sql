SELECT
    CASE grouping(country, device_type) WHEN 0 THEN 'device' WHEN 1 THEN 'country' ELSE 'all' END
        AS grain,
    country,
    device_type,
    count(*) AS authorizations,
    count(*) FILTER (status = 'APPROVED') AS approved,
    count(*) FILTER (status = 'DECLINED') AS declined,
    approved / authorizations AS approval_rate,
    avg(risk_score) AS mean_risk
FROM labelled_events
WHERE survives
GROUP BY ROLLUP (country, device_type)
HAVING authorizations > 0
