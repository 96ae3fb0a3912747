SELECT *
FROM auth_events
ORDER BY event_time, auth_id, dc, amount, currency, merchant_id, country, status, risk_score,
    card_bin, device_type NULLS FIRST
LIMIT 10
