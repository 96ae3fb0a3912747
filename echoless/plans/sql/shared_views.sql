WITH RECURSIVE
messages AS (
    SELECT 'a' AS feed, * FROM feed_a
    UNION ALL
    SELECT 'b' AS feed, * FROM feed_b
),
-- Ill-formed UTF-8 is split, as hex, into characters and beginnings of characters.
texts AS (
    SELECT *, list_transform([msg_key, msg_value], lambda data: coalesce(
        try(decode(data)),
        array_to_string(list_transform(
            regexp_extract_all(
                hex(data),
                '(?:C[2-F]|D.)[89AB].'
                || '|(?:E0[AB]|ED[89]|E[1-CEF][89AB]).(?:[89AB].)?'
                || '|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].){0,2}|..'
            ),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
        ), '')
    )) AS decoded
    FROM messages
),
-- DuckDB also takes trailing commas, NaN and Infinity as JSON, so these are ruled out first.
documents AS (
    SELECT *, decoded[1] AS key_text, CASE
        WHEN json_valid(decoded[2]) AND NOT regexp_matches(
            regexp_replace(decoded[2], '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
        ) THEN decoded[2]
    END AS document
    FROM texts
),
parsed AS (
    SELECT
        *,
        json_type(document) AS document_type,
        list_reverse(json_extract(document, '$.*'))[
            list_position(list_reverse(json_keys(document)), 'authId')
        ] AS id_member,
        CASE WHEN json_type(id_member) = 'VARCHAR' THEN id_member ->> '$' END AS auth_id
    FROM documents
),
records AS MATERIALIZED (
    SELECT
        feed, partition_id, msg_offset, arrival_time, auth_id,
        epoch_ms(arrival_time) AS arrival_ms,
        coalesce(key_text, auth_id, 'unknown') AS record_key,
        CASE
            WHEN msg_key IS NOT NULL THEN 'message'
            WHEN auth_id IS NOT NULL THEN 'payload'
            ELSE 'default'
        END AS key_source,
        CASE WHEN document_type = 'OBJECT' THEN document END AS payload,
        row_number() OVER (ORDER BY arrival_time, feed, partition_id, msg_offset) AS turn
    FROM parsed
    WHERE CASE
        WHEN msg_key IS NOT NULL THEN document_type IN ('OBJECT', 'NULL')
        ELSE document_type = 'OBJECT'
            AND coalesce(json_type(id_member), 'NULL') IN ('VARCHAR', 'NULL')
    END
),
openings (record_key, turn, arrival_ms) AS (
    SELECT record_key, min(turn), min(arrival_ms) FROM records GROUP BY record_key
    UNION ALL
    SELECT r.record_key, min(r.turn), min(r.arrival_ms)
    FROM openings AS o
    JOIN records AS r ON r.record_key = o.record_key AND r.arrival_ms >= o.arrival_ms + 300000
    GROUP BY r.record_key
),
survivors AS (
    SELECT * FROM records WHERE turn IN (SELECT turn FROM openings)
),
decisions AS (
    SELECT r.*, kept, r.turn <> kept.turn AS is_duplicate
    FROM records AS r
    ASOF JOIN survivors AS kept ON r.record_key = kept.record_key AND r.turn >= kept.turn
),
numbered_events AS MATERIALIZED (
    SELECT *, epoch_ms(event_time) AS event_ms, row_number() OVER (
        ORDER BY event_time, dc, amount, currency, merchant_id, country, status, risk_score,
            card_bin, device_type NULLS FIRST
    ) AS turn
    FROM auth_events
),
event_openings (auth_id, turn, event_ms) AS (
    SELECT auth_id, min(turn), min(event_ms) FROM numbered_events GROUP BY auth_id
    UNION ALL
    SELECT e.auth_id, min(e.turn), min(e.event_ms)
    FROM event_openings AS o
    JOIN numbered_events AS e ON e.auth_id = o.auth_id AND e.event_ms >= o.event_ms + 300000
    GROUP BY e.auth_id
),
labelled_events AS (
    SELECT *, turn IN (SELECT turn FROM event_openings) AS survives FROM numbered_events
)
