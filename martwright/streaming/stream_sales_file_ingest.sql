SELECT DISTINCT line_id, strftime(sold_at, '%Y%m%d')::INT AS date_key, receipt_no, store_code, product_code,
    quantity_sold, unit_price
FROM till_lines
