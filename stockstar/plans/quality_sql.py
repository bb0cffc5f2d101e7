"""Data-quality checks stated in DuckDB SQL over the raw tables, for tests of
:mod:`stockstar.plans.quality`."""

from __future__ import annotations

from stockstar.plans.core_sql import CORE_LAYER_SQL

MOVEMENT_TYPE_TOTALS_SQL = CORE_LAYER_SQL + """
SELECT movement_type, count(*) AS movement_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM core_movements GROUP BY movement_type
"""

ORDERS_WITHOUT_DISPATCH_SQL = CORE_LAYER_SQL + """
SELECT order_status, count(*) AS order_count
FROM core_orders
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM core_dispatches)
GROUP BY order_status
"""

ORDERS_WITHOUT_ITEMS_SQL = CORE_LAYER_SQL + """
SELECT sales_order_id, order_number FROM core_orders
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM core_lines)
"""

NEGATIVE_STOCK_SQL = CORE_LAYER_SQL + """
, balances AS (
  SELECT product_id, coalesce(to_godown_id, from_godown_id) AS godown_id,
         sum(CASE movement_type WHEN 'INWARD' THEN quantity WHEN 'OUTWARD' THEN -quantity ELSE 0 END) AS stock
  FROM core_movements GROUP BY 1, 2
)
SELECT p.sku, p.product_name, g.godown_name, CAST(sum(b.stock) AS BIGINT) AS current_stock
FROM balances b
JOIN core_products p ON p.product_id = b.product_id
LEFT JOIN (SELECT DISTINCT godown_id, nullif(trim(godown_name, ' '), '') AS godown_name FROM godowns_raw) g
  ON g.godown_id = b.godown_id
GROUP BY p.sku, p.product_name, g.godown_name
HAVING sum(b.stock) < 0
"""

COMPLETED_DISPATCH_COVERAGE_SQL = CORE_LAYER_SQL + """
, pairs AS (
  SELECT CASE WHEN d.dispatch_id IS NULL THEN 'Without Dispatch' ELSE 'With Dispatch' END AS dispatch_state
  FROM core_orders o LEFT JOIN core_dispatches d ON d.sales_order_id = o.sales_order_id
  WHERE o.order_status = 'Completed'
)
SELECT s.dispatch_state, count(p.dispatch_state) AS row_count
FROM (VALUES ('With Dispatch'), ('Without Dispatch')) s(dispatch_state)
LEFT JOIN pairs p ON p.dispatch_state = s.dispatch_state
GROUP BY s.dispatch_state
"""

CORE_HEALTH_SQL = CORE_LAYER_SQL + """
SELECT 'OrdersWithoutItems' AS check_name,
       (SELECT count(*) FROM core_orders WHERE sales_order_id NOT IN (SELECT sales_order_id FROM core_lines)) AS issue_count
UNION ALL
SELECT 'ItemsWithoutProduct', (SELECT count(*) FROM core_lines WHERE product_id NOT IN (SELECT product_id FROM core_products))
UNION ALL
SELECT 'BadOrderReferences',
       (SELECT count(*) FROM core_orders
        WHERE distributor_id NOT IN (SELECT distributor_id FROM core_distributors)
           OR sales_head_id NOT IN (SELECT sales_head_id FROM sales_heads_raw))
"""

NET_INVENTORY_TOTALS_SQL = CORE_LAYER_SQL + """
SELECT CAST(sum(inward_quantity) AS BIGINT) AS total_inward_quantity,
       CAST(sum(outward_quantity) AS BIGINT) AS total_outward_quantity,
       CAST(sum(inward_quantity) - sum(outward_quantity) AS BIGINT) AS net_movement_quantity
FROM movement_fact_rows
"""

SALES_FLAG_DISTRIBUTION_SQL = CORE_LAYER_SQL + """
SELECT 'is_cross_base_region_sale' AS flag_name, is_cross_base_region_sale AS flag_value, count(*) AS sales_rows,
       CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales
FROM sales_fact_rows GROUP BY 2
UNION ALL
SELECT 'is_outside_assigned_sales_head', is_outside_assigned_sales_head, count(*), CAST(sum(line_total_2dp) AS DECIMAL(24,2))
FROM sales_fact_rows GROUP BY 2
"""

DUPLICATE_STAGED_IDS_SQL = """
SELECT 'sales_orders_raw' AS table_name, sales_order_id AS id, count(*) AS duplicate_count
FROM sales_orders_raw GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_order_items_raw', sales_order_item_id, count(*)
FROM sales_order_items_raw GROUP BY sales_order_item_id HAVING count(*) > 1
"""

BLANK_PRODUCT_KEYS_SQL = """
SELECT product_id, sku, category_name FROM products_raw WHERE nullif(trim(sku, ' '), '') IS NULL
"""
