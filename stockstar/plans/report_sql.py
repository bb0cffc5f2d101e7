"""Fact builds and reports stated in DuckDB SQL over the raw tables, for tests.

Each constant starts with the core layer's ``WITH`` clause (:mod:`stockstar.plans.core_sql`)
and states one job's result from the contract of the rules, independently of the
DataFrame plans in :mod:`stockstar.plans.star` and :mod:`stockstar.plans.reports`.
"""

from __future__ import annotations

from stockstar.plans.core_sql import CORE_LAYER_SQL, mean6_sql


def _month_columns(d: str) -> str:
    return (
        f"year({d}) AS year_number, month({d}) AS month_number, strftime({d}, '%B') AS month_name, "
        f"strftime({d}, '%Y-%m') AS year_month, quarter({d}) AS quarter_number, 'Q' || quarter({d}) AS quarter_name"
    )


def _round_div_sql(cents: str, n: str) -> str:
    """``cents / 100 / n`` rounded half up to 2 decimals, exactly."""
    s = f"CAST({cents} AS HUGEINT)"
    q = f"sign({s}) * ((abs({s}) * 2 + {n}) // (2 * {n}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


SALES_FACT_SQL = CORE_LAYER_SQL + """
SELECT sales_order_item_id, sales_order_id, order_number,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INT) AS order_date_key,
       product_id, distributor_id, sales_head_id, branch_id, quantity, CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
       discount_percent, line_total_2dp AS line_total, order_status, is_cross_base_region_sale, is_outside_assigned_sales_head
FROM sales_fact_rows
"""

MOVEMENT_FACT_SQL = CORE_LAYER_SQL + """
SELECT movement_type, product_id,
       CAST(year(movement_date) * 10000 + month(movement_date) * 100 + day(movement_date) AS INT) AS movement_date_key,
       from_godown_id, to_godown_id, quantity, inward_quantity, outward_quantity, reference_id
FROM movement_fact_rows
"""

PRODUCT_PERFORMANCE_SQL = CORE_LAYER_SQL + f"""
, monthly AS (
  SELECT {_month_columns('order_date')}, product_id,
         count(DISTINCT sales_order_id) AS total_orders, count(*) AS total_order_lines,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales,
         {mean6_sql('unit_price * 100')} AS avg_unit_price,
         {mean6_sql('discount_percent * 100')} AS avg_discount_percent,
         {mean6_sql('line_total_2dp * 100')} AS avg_line_sales
  FROM sales_fact_rows GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT m.year_number, m.month_number, m.month_name, m.year_month, m.quarter_number, m.quarter_name, m.product_id,
       p.sku, p.product_name, p.category_name, m.total_orders, m.total_order_lines, m.total_quantity_sold,
       m.total_sales, m.avg_unit_price, m.avg_discount_percent, m.avg_line_sales,
       CAST(rank() OVER (PARTITION BY m.year_month ORDER BY m.total_sales DESC) AS INT) AS sales_rank_in_month,
       CAST(rank() OVER (PARTITION BY m.year_month ORDER BY m.total_quantity_sold DESC) AS INT) AS quantity_rank_in_month
FROM monthly m JOIN core_products p ON p.product_id = m.product_id
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT year_month, product_id, sku, product_name, category_name, total_quantity_sold, total_sales, sales_rank_in_month
FROM ({PRODUCT_PERFORMANCE_SQL}) performance
WHERE sales_rank_in_month <= 10
"""

CATEGORY_SALES_TOTALS_SQL = f"""
SELECT category_name, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_quantity_sold) AS BIGINT) AS total_quantity_sold, CAST(sum(total_sales) AS DECIMAL(24,2)) AS total_sales
FROM ({PRODUCT_PERFORMANCE_SQL}) performance
GROUP BY category_name
"""


SALES_HEAD_PERFORMANCE_SQL = CORE_LAYER_SQL + f"""
, monthly AS (
  SELECT {_month_columns('order_date')}, sales_head_id,
         any_value(sales_head_name) AS sales_head_name, any_value(branch_name) AS branch_name,
         any_value(region_name) AS region_name,
         count(DISTINCT sales_order_id) AS total_orders, count(*) AS total_order_lines,
         count(DISTINCT distributor_id) AS active_distributors, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales, {mean6_sql('line_total_2dp * 100')} AS avg_line_sales
  FROM sales_fact_rows GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY total_sales DESC) AS INT) AS sales_rank_in_month,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY total_quantity DESC) AS INT) AS quantity_rank_in_month
FROM monthly
"""

EXECUTIVE_SALES_SUMMARY_SQL = CORE_LAYER_SQL + f"""
, sales AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, min(order_date) AS any_day,
         count(DISTINCT sales_order_id) AS total_orders, count(DISTINCT distributor_id) AS active_distributors,
         count(DISTINCT product_id) AS active_products, count(DISTINCT sales_head_id) AS active_sales_heads,
         count(*) AS total_order_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales, {mean6_sql('line_total_2dp * 100')} AS avg_line_sales,
         {_round_div_sql('sum(line_total_2dp * 100)', 'CAST(count(DISTINCT sales_order_id) AS HUGEINT)')} AS avg_order_value
  FROM sales_fact_rows GROUP BY 1
),
stock AS (
  SELECT strftime(movement_date, '%Y-%m') AS year_month, min(movement_date) AS any_day,
         CAST(sum(inward_quantity) AS BIGINT) AS total_inward_quantity,
         CAST(sum(outward_quantity) AS BIGINT) AS total_outward_quantity,
         CAST(sum(inward_quantity) - sum(outward_quantity) AS BIGINT) AS net_movement_quantity
  FROM movement_fact_rows GROUP BY 1
),
months AS (
  SELECT coalesce(s.year_month, m.year_month) AS ym, coalesce(s.any_day, m.any_day) AS d, s.*,
         m.total_inward_quantity, m.total_outward_quantity, m.net_movement_quantity
  FROM sales s FULL OUTER JOIN stock m ON m.year_month = s.year_month
)
SELECT {_month_columns('d')},
       coalesce(total_orders, 0) AS total_orders, coalesce(active_distributors, 0) AS active_distributors,
       coalesce(active_products, 0) AS active_products, coalesce(active_sales_heads, 0) AS active_sales_heads,
       coalesce(total_order_lines, 0) AS total_order_lines, coalesce(total_quantity, 0) AS total_quantity,
       coalesce(total_sales, CAST(0 AS DECIMAL(24,2))) AS total_sales, avg_line_sales, avg_order_value,
       coalesce(total_inward_quantity, 0) AS total_inward_quantity, coalesce(total_outward_quantity, 0) AS total_outward_quantity,
       coalesce(net_movement_quantity, 0) AS net_movement_quantity
FROM months
"""

DISTRIBUTOR_PERFORMANCE_SQL = CORE_LAYER_SQL + """
, yearly AS (
  SELECT CAST(year(order_date) AS INT) AS sales_year, distributor_id, any_value(distributor_name) AS distributor_name,
         sales_head_id, any_value(sales_head_name) AS sales_head_name, any_value(branch_id) AS branch_id,
         any_value(region_name) AS region_name, count(DISTINCT sales_order_id) AS total_orders,
         CAST(sum(line_total) AS DECIMAL(38,6)) AS yearly_turnover
  FROM sales_detail_rows WHERE order_status IS DISTINCT FROM 'Cancelled'
  GROUP BY 1, distributor_id, sales_head_id
)
SELECT *, CAST(rank() OVER (PARTITION BY sales_year ORDER BY yearly_turnover DESC) AS INT) AS yearly_rank
FROM yearly
"""

CROSS_REGION_SALES_SQL = CORE_LAYER_SQL + """
SELECT s.sales_head_id, any_value(s.sales_head_name) AS sales_head_name, any_value(s.region_name) AS seller_region,
       s.distributor_id, any_value(s.distributor_name) AS distributor_name, any_value(d.region_name) AS distributor_region,
       CAST(year(s.order_date) AS INT) AS sales_year, count(DISTINCT s.sales_order_id) AS total_orders,
       CAST(sum(s.line_total) AS DECIMAL(38,6)) AS total_turnover
FROM sales_detail_rows s JOIN core_distributors d ON d.distributor_id = s.distributor_id
WHERE s.order_status IS DISTINCT FROM 'Cancelled' AND s.region_name <> d.region_name
GROUP BY s.sales_head_id, s.distributor_id, CAST(year(s.order_date) AS INT)
"""

INVENTORY_PRODUCT_MOVEMENT_SQL = CORE_LAYER_SQL + f"""
, monthly AS (
  SELECT {_month_columns('movement_date')}, product_id,
         count(*) AS total_movement_rows, CAST(sum(quantity) AS BIGINT) AS total_movement_quantity,
         CAST(sum(inward_quantity) AS BIGINT) AS total_inward_quantity,
         CAST(sum(outward_quantity) AS BIGINT) AS total_outward_quantity,
         CAST(sum(inward_quantity) - sum(outward_quantity) AS BIGINT) AS net_movement_quantity,
         count(*) FILTER (WHERE movement_type = 'INWARD') AS inward_rows,
         count(*) FILTER (WHERE movement_type = 'OUTWARD') AS outward_rows
  FROM movement_fact_rows GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT m.year_number, m.month_number, m.month_name, m.year_month, m.quarter_number, m.quarter_name, m.product_id,
       p.sku, p.product_name, p.category_name, m.total_movement_rows, m.total_movement_quantity,
       m.total_inward_quantity, m.total_outward_quantity, m.net_movement_quantity, m.inward_rows, m.outward_rows,
       CAST(rank() OVER (PARTITION BY m.year_month ORDER BY m.total_outward_quantity DESC) AS INT) AS outward_rank_in_month,
       CAST(rank() OVER (PARTITION BY m.year_month ORDER BY m.total_inward_quantity DESC) AS INT) AS inward_rank_in_month,
       CAST(rank() OVER (PARTITION BY m.year_month ORDER BY m.net_movement_quantity DESC) AS INT) AS net_rank_in_month
FROM monthly m JOIN core_products p ON p.product_id = m.product_id
"""

DISTRIBUTOR_SALES_HEAD_PERFORMANCE_SQL = CORE_LAYER_SQL + f"""
, yearly AS (
  SELECT CAST(year(order_date) AS INT) AS year_number, distributor_id, any_value(distributor_name) AS distributor_name,
         sales_head_id, any_value(sales_head_name) AS sales_head_name, is_outside_assigned_sales_head,
         CASE WHEN is_outside_assigned_sales_head = 1 THEN 'Outside Assigned Sales Head' ELSE 'Within Assigned Sales Head' END
           AS sales_ownership_status,
         count(DISTINCT sales_order_id) AS total_orders, count(*) AS total_order_lines,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales,
         {mean6_sql('line_total_2dp * 100')} AS avg_line_sales
  FROM sales_fact_rows
  GROUP BY 1, distributor_id, sales_head_id, is_outside_assigned_sales_head
)
SELECT *, CAST(rank() OVER (PARTITION BY year_number ORDER BY total_sales DESC) AS INT) AS distributor_sales_rank_by_year
FROM yearly
"""

CATEGORY_PERFORMANCE_SQL = CORE_LAYER_SQL + f"""
, sales AS (
  SELECT strftime(s.order_date, '%Y-%m') AS year_month, min(s.order_date) AS any_day, p.category_name,
         count(DISTINCT s.sales_order_id) AS total_orders, count(*) AS total_order_lines,
         CAST(sum(s.quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(s.line_total_2dp) AS DECIMAL(24,2)) AS total_sales
  FROM sales_fact_rows s JOIN core_products p ON p.product_id = s.product_id
  GROUP BY 1, 3
),
stock AS (
  SELECT strftime(m.movement_date, '%Y-%m') AS year_month, min(m.movement_date) AS any_day, p.category_name,
         CAST(sum(m.inward_quantity) AS BIGINT) AS total_inward_quantity,
         CAST(sum(m.outward_quantity) AS BIGINT) AS total_outward_quantity
  FROM movement_fact_rows m JOIN core_products p ON p.product_id = m.product_id
  GROUP BY 1, 3
),
both_sides AS (
  SELECT coalesce(s.any_day, m.any_day) AS d, coalesce(s.category_name, m.category_name) AS category_name,
         coalesce(s.total_orders, 0) AS total_orders, coalesce(s.total_order_lines, 0) AS total_order_lines,
         coalesce(s.total_quantity_sold, 0) AS total_quantity_sold,
         coalesce(s.total_sales, CAST(0 AS DECIMAL(24,2))) AS total_sales,
         coalesce(m.total_inward_quantity, 0) AS total_inward_quantity,
         coalesce(m.total_outward_quantity, 0) AS total_outward_quantity
  FROM sales s FULL OUTER JOIN stock m ON m.year_month = s.year_month AND m.category_name = s.category_name
)
SELECT {_month_columns('d')}, category_name, total_orders, total_order_lines, total_quantity_sold, total_sales,
       total_inward_quantity, total_outward_quantity,
       CAST(total_inward_quantity - total_outward_quantity AS BIGINT) AS net_movement_quantity,
       CASE WHEN total_inward_quantity = 0 THEN NULL ELSE CAST(CAST(
         (CAST(total_outward_quantity AS HUGEINT) * 20000 + total_inward_quantity) // (2 * CAST(total_inward_quantity AS HUGEINT))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS outward_to_inward_percent,
       CAST(rank() OVER (PARTITION BY strftime(d, '%Y-%m') ORDER BY total_sales DESC) AS INT) AS sales_rank_in_month,
       CAST(rank() OVER (PARTITION BY strftime(d, '%Y-%m') ORDER BY total_outward_quantity DESC) AS INT) AS outward_rank_in_month
FROM both_sides
"""

SALES_BY_OWNERSHIP_SQL = CORE_LAYER_SQL + """
SELECT CASE WHEN is_outside_assigned_sales_head = 1 THEN 'Outside Assigned Sales Head' ELSE 'Within Assigned Sales Head' END
         AS sales_ownership_status,
       count(*) AS sales_rows, CAST(sum(line_total_2dp) AS DECIMAL(24,2)) AS total_sales
FROM sales_fact_rows GROUP BY 1
"""

OWNERSHIP_TOTALS_SQL = f"""
SELECT sales_ownership_status, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_order_lines) AS BIGINT) AS total_order_lines, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_sales) AS DECIMAL(24,2)) AS total_sales
FROM ({DISTRIBUTOR_SALES_HEAD_PERFORMANCE_SQL}) performance
GROUP BY sales_ownership_status
"""

MOVEMENT_BY_LABEL_SQL = CORE_LAYER_SQL + """
SELECT CASE movement_type WHEN 'INWARD' THEN 'Stock In' WHEN 'OUTWARD' THEN 'Stock Out' ELSE 'Other Movement' END
         AS movement_type_label,
       count(*) AS movement_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(inward_quantity) AS BIGINT) AS total_inward_quantity, CAST(sum(outward_quantity) AS BIGINT) AS total_outward_quantity
FROM movement_fact_rows GROUP BY 1
"""

FAST_MOVING_PRODUCTS_SQL = f"""
SELECT year_month, product_id, product_name, category_name, total_outward_quantity, outward_rank_in_month
FROM ({INVENTORY_PRODUCT_MOVEMENT_SQL}) movement
WHERE outward_rank_in_month <= 10
"""

SLOW_MOVING_PRODUCTS_SQL = f"""
SELECT year_month, product_id, product_name, category_name, total_inward_quantity, total_outward_quantity,
       net_movement_quantity,
       CAST(CAST((CAST(total_outward_quantity AS HUGEINT) * 20000 + total_inward_quantity)
                 // (2 * CAST(total_inward_quantity AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
         AS outward_to_inward_percent
FROM ({INVENTORY_PRODUCT_MOVEMENT_SQL}) movement
WHERE year_month > '2019-12' AND total_inward_quantity > 0
  AND CAST(total_outward_quantity AS DECIMAL(38,2)) < 0.20 * total_inward_quantity
"""
