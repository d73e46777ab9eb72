SELECT po_number, min(move_date) FILTER (move_type = 'order') AS ordered_on,
    min(move_date) FILTER (move_type = 'receipt') AS first_receipt_on,
    max(move_date) FILTER (move_type = 'receipt') AS last_receipt_on,
    coalesce(sum(quantity) FILTER (move_type = 'order'), 0)::BIGINT AS quantity_ordered,
    coalesce(sum(quantity) FILTER (move_type = 'receipt'), 0)::BIGINT AS quantity_received,
    (first_receipt_on - ordered_on)::INT AS days_to_first_receipt,
    CASE WHEN ordered_on IS NULL THEN 'unordered' WHEN quantity_received >= quantity_ordered THEN 'complete'
        WHEN first_receipt_on IS NULL THEN 'open' ELSE 'partial' END AS po_status
FROM (SELECT DISTINCT * FROM stock_moves)
WHERE move_type IN ('order', 'receipt') AND po_number IS NOT NULL GROUP BY po_number
