SELECT
    auth_id,
    count(*) FILTER (was_sent) AS sent,
    count(*) FILTER (NOT was_sent) AS stored,
    CASE
        WHEN stored = 0 THEN 'not_stored'
        WHEN sent = 0 THEN 'not_sent'
        WHEN stored > sent THEN 'stored_too_often'
    END AS finding
FROM (SELECT auth_id, true AS was_sent FROM parsed UNION ALL SELECT auth_id, false FROM auth_events)
WHERE auth_id IS NOT NULL
GROUP BY auth_id
HAVING finding IS NOT NULL
