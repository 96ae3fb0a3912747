SELECT
    column_name,
    count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_rows,
    count(DISTINCT text) AS distinct_values,
    count(DISTINCT translate(
        trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )) AS distinct_folded,
    max(length(text))::INTEGER AS max_length
FROM auth_events
UNPIVOT INCLUDE NULLS (
    text FOR column_name
    IN (auth_id, dc, currency, merchant_id, country, status, card_bin, device_type)
)
GROUP BY column_name
