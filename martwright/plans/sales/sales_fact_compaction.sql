SELECT line_id, receipt_no, sold_at, store_code, product_code, quantity_sold, unit_price FROM till_lines
