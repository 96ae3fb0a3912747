SELECT
    DATE '1970-01-01' + floor(event_ms / 86400000)::INTEGER AS event_day,
    merchant_id,
    currency,
    count(*) FILTER (survives) AS authorizations,
    count(*) FILTER (NOT survives) AS duplicates,
    sum(if(charged AND survives, amount, 0)) AS approved_amount,
    sum(if(charged AND NOT survives, amount, 0)) AS overstated_amount
FROM (
    SELECT *, status = 'APPROVED' AND amount > 0 AND isfinite(amount) AS charged
    FROM labelled_events
)
GROUP BY ALL
