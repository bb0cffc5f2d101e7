"""The core layer stated as one DuckDB ``WITH`` clause over the raw tables.

This is an independent statement of the loading rules (trim, blank as NULL, strict
date/integer/decimal shapes, latest version per id, reference checks), used to test
the DataFrame plans: each tested job has a SQL constant beside its code that starts
with :data:`CORE_LAYER_SQL` and selects from the named core relations.
"""

from __future__ import annotations


def _text(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _date(c: str) -> str:
    t = _text(c)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def _int(c: str) -> str:
    t = _text(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END)"


def _dec(c: str, p: int, s: int) -> str:
    t = _text(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({t} AS DECIMAL({p},{s})) END)"


def mean6_sql(cents: str) -> str:
    """The mean of a 2-decimal measure rounded half up to 6 decimals, in exact integer
    arithmetic (``cents`` is the measure × 100 as an integer expression)."""
    s = f"sum(CAST({cents} AS HUGEINT))"
    n = "CAST(count(*) AS HUGEINT)"
    q = f"sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6))"


CORE_LAYER_SQL = f"""
WITH
core_branches AS (
  SELECT DISTINCT branch_id, {_text('branch_name')} AS branch_name, {_text('region')} AS region_name
  FROM branches_raw
),
core_sales_heads AS (
  SELECT DISTINCT h.sales_head_id, {_text('h.sales_head_name')} AS sales_head_name, h.home_branch_id AS branch_id
  FROM sales_heads_raw h
),
core_categories AS (
  SELECT DISTINCT {_text('category_name')} AS category_name
  FROM product_categories_raw WHERE {_text('category_name')} IS NOT NULL
),
all_products AS (
  SELECT DISTINCT product_id, {_text('sku')} AS sku, {_text('category_name')} AS category_name,
         trim(coalesce(category_name, '') || ' ' || coalesce(model_number, ''), ' ') AS product_name,
         'PCS' AS unit_of_measure, CASE WHEN is_active = '1' THEN 1 ELSE 0 END AS is_active
  FROM products_raw
  WHERE {_text('sku')} IS NOT NULL AND {_text('category_name')} IN (SELECT category_name FROM core_categories)
),
sku_products AS (
  SELECT sku, min(product_id) AS product_id FROM all_products GROUP BY sku
),
core_products AS (
  SELECT * FROM all_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sku, product_name, category_name) = 1
),
latest_distributors AS (
  SELECT * FROM distributors_raw
  QUALIFY row_number() OVER (PARTITION BY distributor_id ORDER BY loaded_at DESC) = 1
),
core_distributors AS (
  SELECT d.distributor_id, {_text('d.distributor_name')} AS distributor_name, b.region_name,
         {_dec('d.credit_limit', 18, 2)} AS credit_limit, d.assigned_sales_head_id AS sales_head_id
  FROM latest_distributors d
  JOIN (SELECT DISTINCT branch_id, region_name FROM core_branches WHERE region_name IS NOT NULL) b
    ON b.branch_id = d.region_branch_id
  WHERE {_text('d.distributor_name')} IS NOT NULL AND {_dec('d.credit_limit', 18, 2)} IS NOT NULL
),
latest_orders AS (
  SELECT * FROM sales_orders_raw
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY loaded_at DESC) = 1
),
core_orders AS (
  SELECT o.sales_order_id, {_text('o.order_number')} AS order_number, {_date('o.order_date')} AS order_date,
         o.distributor_id, o.sales_head_id, {_text('o.order_status')} AS order_status
  FROM latest_orders o
  WHERE {_date('o.order_date')} IS NOT NULL
    AND o.distributor_id IN (SELECT distributor_id FROM core_distributors)
    AND o.sales_head_id IN (SELECT sales_head_id FROM sales_heads_raw)
),
staged_lines AS (
  SELECT sales_order_item_id, sales_order_id, {_text('sku')} AS sku, {_int('quantity')} AS quantity,
         {_dec('unit_price', 18, 2)} AS unit_price, {_dec('discount_percent', 5, 2)} AS discount_percent
  FROM sales_order_items_raw
  QUALIFY row_number() OVER (PARTITION BY sales_order_item_id ORDER BY loaded_at DESC) = 1
),
core_lines AS (
  SELECT l.sales_order_item_id, l.sales_order_id, p.product_id, l.quantity, l.unit_price, l.discount_percent,
         CAST(l.quantity * l.unit_price * (100 - l.discount_percent) * 0.01 AS DECIMAL(38,6)) AS line_total
  FROM staged_lines l
  JOIN sku_products p ON p.sku = l.sku
  WHERE l.sales_order_id IN (SELECT sales_order_id FROM core_orders)
    AND l.quantity > 0 AND l.unit_price IS NOT NULL AND l.discount_percent IS NOT NULL
),
core_dispatches AS (
  SELECT dispatch_id, sales_order_id, godown_id, {_date('dispatch_date')} AS dispatch_date,
         {_text('lr_number')} AS lr_number, {_text('transport_name')} AS transporter_name,
         {_text('dispatch_status')} AS dispatch_status
  FROM dispatches_raw
  WHERE {_date('dispatch_date')} IS NOT NULL
    AND sales_order_id IN (SELECT sales_order_id FROM core_orders)
    AND godown_id IN (SELECT godown_id FROM godowns_raw)
  QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY loaded_at DESC) = 1
),
staged_inward AS (
  SELECT * FROM stock_inward_raw
  QUALIFY row_number() OVER (PARTITION BY inward_id ORDER BY loaded_at DESC) = 1
),
core_movements AS (
  SELECT 'OUTWARD' AS movement_type, l.product_id, d.godown_id AS from_godown_id, CAST(NULL AS BIGINT) AS to_godown_id,
         l.quantity, d.dispatch_id AS reference_id, d.dispatch_date AS movement_date
  FROM core_dispatches d JOIN core_lines l ON l.sales_order_id = d.sales_order_id
  UNION ALL
  SELECT 'INWARD', p.product_id, CAST(NULL AS BIGINT), r.godown_id, {_int('r.quantity')}, r.inward_id, {_date('r.inward_date')}
  FROM staged_inward r JOIN sku_products p ON p.sku = {_text('r.sku')}
  WHERE r.godown_id IN (SELECT godown_id FROM godowns_raw)
    AND {_date('r.inward_date')} IS NOT NULL AND {_int('r.quantity')} > 0
),
core_price_history AS (
  SELECT r.price_history_id, p.product_id, {_date('r.effective_from_date')} AS effective_from_date,
         {_date('r.effective_to_date')} AS effective_to_date, {_dec('r.unit_price', 18, 2)} AS unit_price,
         {_text('r.price_list_branch')} AS price_list_branch
  FROM price_history_raw r JOIN sku_products p ON p.sku = {_text('r.sku')}
  WHERE {_date('r.effective_from_date')} IS NOT NULL AND {_date('r.effective_to_date')} IS NOT NULL
    AND {_dec('r.unit_price', 18, 2)} IS NOT NULL
),
sales_detail_rows AS (
  SELECT l.sales_order_item_id, l.sales_order_id, o.order_number, o.order_date, o.order_status,
         o.distributor_id, d.distributor_name, o.sales_head_id, h.sales_head_name, b.branch_id, b.branch_name,
         b.region_name, l.product_id, p.sku, p.product_name, p.category_name, l.quantity, l.unit_price,
         l.discount_percent, l.line_total
  FROM core_lines l
  JOIN core_orders o ON o.sales_order_id = l.sales_order_id
  JOIN core_distributors d ON d.distributor_id = o.distributor_id
  JOIN core_sales_heads h ON h.sales_head_id = o.sales_head_id
  JOIN core_branches b ON b.branch_id = h.branch_id AND b.region_name IS NOT NULL
  JOIN core_products p ON p.product_id = l.product_id
  JOIN core_categories c ON c.category_name = p.category_name
),
sales_fact_rows AS (
  SELECT s.*, CAST(round(s.line_total, 2) AS DECIMAL(14,2)) AS line_total_2dp,
         CASE WHEN d.region_name IS NOT NULL AND s.region_name IS NOT NULL AND d.region_name <> s.region_name THEN 1 ELSE 0 END
           AS is_cross_base_region_sale,
         CASE WHEN d.sales_head_id IS NOT NULL AND d.sales_head_id <> s.sales_head_id THEN 1 ELSE 0 END
           AS is_outside_assigned_sales_head
  FROM sales_detail_rows s JOIN core_distributors d ON d.distributor_id = s.distributor_id
  WHERE s.order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
),
movement_fact_rows AS (
  SELECT movement_type, product_id, movement_date, from_godown_id, to_godown_id, quantity,
         CASE WHEN movement_type = 'INWARD' THEN quantity ELSE 0 END AS inward_quantity,
         CASE WHEN movement_type = 'OUTWARD' THEN quantity ELSE 0 END AS outward_quantity, reference_id
  FROM core_movements
  WHERE movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND product_id IN (SELECT product_id FROM core_products)
)
"""

ORDER_LINES_SQL = CORE_LAYER_SQL + """
SELECT sales_order_item_id, sales_order_id, product_id, quantity, unit_price, discount_percent, line_total
FROM core_lines
"""

DISPATCHES_SQL = CORE_LAYER_SQL + """
SELECT dispatch_id, sales_order_id, godown_id, dispatch_date, lr_number, transporter_name, dispatch_status
FROM core_dispatches
"""

MOVEMENTS_SQL = CORE_LAYER_SQL + """
SELECT movement_type, product_id, from_godown_id, to_godown_id, quantity, reference_id, movement_date
FROM core_movements
"""

SALES_DETAIL_SQL = CORE_LAYER_SQL + """
SELECT * FROM sales_detail_rows
"""

INVENTORY_STATUS_SQL = CORE_LAYER_SQL + """
SELECT m.product_id, p.sku, p.product_name, p.category_name, m.godown_id, g.godown_name, m.current_stock
FROM (
  SELECT product_id, coalesce(to_godown_id, from_godown_id) AS godown_id,
         CAST(sum(CASE movement_type WHEN 'INWARD' THEN quantity WHEN 'OUTWARD' THEN -quantity ELSE 0 END) AS BIGINT) AS current_stock
  FROM core_movements GROUP BY 1, 2
) m
JOIN core_products p ON p.product_id = m.product_id
JOIN core_categories c ON c.category_name = p.category_name
JOIN (SELECT DISTINCT godown_id, nullif(trim(godown_name, ' '), '') AS godown_name FROM godowns_raw) g ON g.godown_id = m.godown_id
"""

PRICE_HISTORY_SQL = CORE_LAYER_SQL + """
SELECT price_history_id, product_id, effective_from_date, effective_to_date, unit_price, price_list_branch
FROM core_price_history
"""

GODOWN_DIMENSION_SQL = CORE_LAYER_SQL + f"""
, godowns AS (
  SELECT * FROM godowns_raw QUALIFY row_number() OVER (PARTITION BY godown_id ORDER BY godown_name, city) = 1
)
SELECT g.godown_id, {_text('g.godown_name')} AS godown_name, {_text('g.city')} AS location,
       CASE WHEN {_text('g.is_main_godown')} = '1' THEN 1 ELSE 0 END AS is_central,
       CASE WHEN {_text('g.is_main_godown')} = '1' THEN NULL ELSE g.branch_id END AS branch_id,
       CASE WHEN {_text('g.is_main_godown')} = '1' THEN NULL ELSE b.branch_name END AS branch_name,
       CASE WHEN {_text('g.is_main_godown')} = '1' THEN NULL ELSE b.region_name END AS region_name
FROM godowns g LEFT JOIN core_branches b ON b.branch_id = g.branch_id
"""
