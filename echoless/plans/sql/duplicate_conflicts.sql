SELECT
    auth_id,
    count(*) AS copies,
    count(DISTINCT e) AS variants,
    epoch_ms(max(event_time)) - epoch_ms(min(event_time)) AS span_ms,
    concat_ws(
        ',',
        if(count(DISTINCT [dc]) > 1, 'dc', NULL),
        if(count(DISTINCT [event_time]) > 1, 'event_time', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [risk_score]) > 1, 'risk_score', NULL),
        if(count(DISTINCT [card_bin]) > 1, 'card_bin', NULL),
        if(count(DISTINCT [device_type]) > 1, 'device_type', NULL)
    ) AS differing
FROM auth_events AS e
GROUP BY auth_id
HAVING copies > 1
