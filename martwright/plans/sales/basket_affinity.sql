WITH items AS (
    SELECT DISTINCT receipt_no, product_code FROM till_lines WHERE product_code IS NOT NULL AND quantity_sold > 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_code) AS baskets FROM items)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT receipt_no) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.receipt_no = b.receipt_no AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.baskets, b.baskets
HAVING count(*) >= 3
