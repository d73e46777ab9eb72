WITH entries AS (
    SELECT strftime(sold_at, '%Y%m%d')::INT AS date_key, product_code, store_code, uploaded_at::DATE AS posted_on,
        count(*) AS line_count, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
        coalesce(sum(quantity_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(20, 2) AS sales_amount
    FROM (SELECT DISTINCT * FROM till_lines)
    JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    GROUP BY ALL
)
SELECT date_key, product_code, store_code, posted_on,
    CASE WHEN posted_on = min(posted_on) OVER so_far THEN 'original' ELSE 'adjustment' END AS entry_type,
    line_count, quantity_sold, sales_amount, (sum(sales_amount) OVER so_far)::DECIMAL(20, 2) AS restated_amount
FROM entries WINDOW so_far AS (PARTITION BY date_key, product_code, store_code ORDER BY posted_on)
