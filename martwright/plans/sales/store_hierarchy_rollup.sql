WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT (3 - grouping(region) - grouping(state) - grouping(store_code))::INT AS level, region, state, store_code,
    count(DISTINCT store_code) AS store_count, coalesce(sum(quantity_sold), 0)::BIGINT AS units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM lines JOIN store_master USING (store_code)
GROUP BY ROLLUP (region, state, store_code) HAVING count(*) > 0
