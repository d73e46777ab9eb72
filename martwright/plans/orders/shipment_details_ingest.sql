WITH shipped AS (
    SELECT event_id, order_id, details,
        CASE WHEN json_valid(details) THEN CASE WHEN json_type(details) = 'OBJECT' THEN details END END AS doc
    FROM order_events WHERE status = 'shipped'
),
typed AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.carrier') = 'VARCHAR' THEN doc ->> '$.carrier' END AS carrier,
        CASE WHEN json_type(doc, '$.weight_g') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.weight_g' AS BIGINT) END AS weight_g,
        CASE WHEN json_type(doc, '$.insured') = 'BOOLEAN' THEN (doc ->> '$.insured')::BOOLEAN END AS insured
    FROM shipped
)
SELECT event_id, order_id,
    CASE WHEN details IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed'
        WHEN (carrier IS NULL AND json_type(doc, '$.carrier') <> 'NULL')
            OR (weight_g IS NULL AND json_type(doc, '$.weight_g') <> 'NULL')
            OR (insured IS NULL AND json_type(doc, '$.insured') <> 'NULL') THEN 'rescued'
        ELSE 'ok' END AS parse_state,
    carrier, weight_g, insured
FROM typed
