"""Side tables that jobs write in addition to their result: quarantines, mappings, counts and keyed facts."""

import pytest

from martwright.catalog import get_jobs
from tests.support import assert_same_rows, query

DISTINCT_LINES_SQL = "(SELECT DISTINCT * FROM till_lines)"
UNMATCHED_PRODUCT_FILTER = (
    "coalesce(product_code NOT IN (SELECT product_code FROM product_master), TRUE)"
)
UNMATCHED_STORE_FILTER = "store_code NOT IN (SELECT store_code FROM store_master)"

# For each job, maps a query on its stored tables to a query on the raw feeds that must return the same rows.
SIDE_TABLE_QUERIES = {
    "star_schema_build": {
        "SELECT line_id FROM fact_sales_quarantine": f"SELECT line_id FROM {DISTINCT_LINES_SQL} WHERE {UNMATCHED_PRODUCT_FILTER} OR {UNMATCHED_STORE_FILTER}",
        "SELECT overflow.quantity_sold FROM fact_sales_overflows": f"""
            SELECT sum(quantity_sold) AS units FROM {DISTINCT_LINES_SQL} WHERE NOT ({UNMATCHED_PRODUCT_FILTER} OR {UNMATCHED_STORE_FILTER})
            GROUP BY sold_at::DATE, product_code, store_code
            HAVING units NOT BETWEEN -2147483648 AND 2147483647
                OR abs(sum(quantity_sold * unit_price::DOUBLE)) > 1e8""",
    },
    "fact_key_resolution": {
        "FROM unresolved_sales_codes": f"""
            SELECT 'product_code', product_code, count(*) FROM {DISTINCT_LINES_SQL} WHERE {UNMATCHED_PRODUCT_FILTER} GROUP BY ALL
            UNION ALL SELECT 'store_code', store_code, count(*) FROM {DISTINCT_LINES_SQL} WHERE {UNMATCHED_STORE_FILTER} GROUP BY ALL""",
    },
    "sales_error_events": {
        "SELECT line_id FROM (FROM screened_sales_lines UNION ALL FROM screened_sales_lines_quarantine)": f"""
            SELECT line_id FROM {DISTINCT_LINES_SQL}""",
        "SELECT line_count FROM sales_rule_counts WHERE rule = 'zero_quantity'": f"""
            SELECT count(*) FROM {DISTINCT_LINES_SQL} WHERE quantity_sold = 0""",
    },
    "medallion_sales_layers": {
        "FROM bronze_till_lines": "FROM till_lines",
        "SELECT line_id FROM silver_till_lines_quarantine WHERE array_contains(broken_rules, 'negative_price')": f"""
            SELECT line_id FROM {DISTINCT_LINES_SQL} WHERE unit_price < 0""",
    },
    "inventory_snapshot_load": {
        "SELECT move_id FROM fact_inventory_snapshot_quarantine": f"""
            SELECT DISTINCT move_id FROM stock_moves WHERE {UNMATCHED_PRODUCT_FILTER} OR {UNMATCHED_STORE_FILTER}""",
        "SELECT move_id FROM fact_inventory_snapshot_unusable_values WHERE cast_state = 'not_finite'": """
            SELECT DISTINCT move_id FROM stock_moves WHERE move_type = 'sale' AND NOT isfinite(sale_value)""",
    },
    "promotion_eligibility_load": {
        "SELECT * EXCEPT (broken_rules) FROM fact_promotion_eligibility_quarantine": f"""
            SELECT DISTINCT * FROM promo_calendar WHERE {UNMATCHED_PRODUCT_FILTER} OR end_date IS NULL OR end_date < start_date""",
    },
    "late_customer_rekey": {
        "SELECT line_id, quantity_sold, unit_price FROM fact_sales_line_rekeyed": f"""
            SELECT line_id, quantity_sold, unit_price FROM {DISTINCT_LINES_SQL}
            WHERE year(sold_at) < 2026 AND customer_key IS NOT NULL""",
        "SELECT line_id, segment FROM fact_sales_line_rekeyed JOIN dim_customer_rekeyed USING (version_key)": f"""
            SELECT line_id, segment FROM {DISTINCT_LINES_SQL} l ASOF JOIN (
                FROM customer_feed
                QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
            ) c ON l.customer_key = c.customer_key AND sold_at::DATE >= effective_date
            WHERE year(sold_at) < 2026 AND op <> 'D'""",
    },
    "grain_check": {
        "SELECT key_json, row_count FROM grain_violations WHERE table_name = 'till_lines'": """
            SELECT '{"line_id":' || line_id || '}', count(*) FROM till_lines GROUP BY line_id HAVING count(*) > 1""",
    },
    "shipment_details_ingest": {
        "SELECT event_id, details FROM shipment_details_unparsed WHERE details LIKE '%trailing'": """
            SELECT event_id, details FROM order_events WHERE status = 'shipped' AND details LIKE '%trailing'""",
    },
    "product_upsert": {
        "SELECT record_id FROM product_catalogue_quarantine": """
            SELECT record_id FROM product_extracts WHERE source_system = 'depot' AND product_code IS NULL""",
    },
    "conformed_product_dimension": {
        "SELECT source_code FROM product_code_map WHERE source_system = 'master' AND product_code = 'P2'": """
            SELECT product_code FROM product_master WHERE upper(trim(product_code)) = 'P2'""",
    },
    "stream_star_aggregate": {
        "SELECT line_id FROM agg_monthly_star_quarantine": f"""
            SELECT line_id FROM {DISTINCT_LINES_SQL} WHERE {UNMATCHED_PRODUCT_FILTER} OR {UNMATCHED_STORE_FILTER}""",
    },
}


@pytest.mark.parametrize("name", SIDE_TABLE_QUERIES)
def test_side_tables_match_source_feeds(spark, awkward_source, warehouse, name):
    get_jobs()[name](spark, awkward_source, warehouse.root)

    for warehouse_sql, source_sql in SIDE_TABLE_QUERIES[name].items():
        expected = query(awkward_source, source_sql).fetchall()
        assert expected
        assert_same_rows(warehouse.sql(warehouse_sql).collect(), expected)
