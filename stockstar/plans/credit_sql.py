"""Receivables, scheme settlement, stock history and restatement stated in DuckDB SQL over the raw
tables, for tests."""

from __future__ import annotations

from stockstar.plans.core_sql import CORE_LAYER_SQL, _date, _dec, _int, _text

CREDIT_LAYER_SQL = CORE_LAYER_SQL + f"""
, core_payments AS (
  SELECT payment_id, sales_order_id, {_date('payment_date')} AS payment_date, {_dec('amount_paid', 18, 2)} AS amount_paid
  FROM payments_raw
  WHERE {_date('payment_date')} IS NOT NULL AND {_dec('amount_paid', 18, 2)} > 0
    AND sales_order_id IN (SELECT sales_order_id FROM core_orders)
    AND distributor_id IN (SELECT distributor_id FROM core_distributors)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
order_totals AS (
  SELECT o.*, (SELECT CAST(round(sum(line_total), 2) AS DECIMAL(18,2)) FROM core_lines l WHERE l.sales_order_id = o.sales_order_id) AS total_amount
  FROM core_orders o
),
core_slabs AS (
  SELECT DISTINCT scheme_slab_id, scheme_id, {_text('slab_name')} AS slab_name, {_dec('min_turnover', 18, 2)} AS min_turnover,
         {_dec('max_turnover', 18, 2)} AS max_turnover, {_text('benefit_type')} AS benefit_type, {_dec('benefit_value', 10, 2)} AS benefit_value
  FROM scheme_slabs_raw
  WHERE {_dec('min_turnover', 18, 2)} IS NOT NULL AND {_dec('benefit_value', 10, 2)} IS NOT NULL
    AND ({_text('max_turnover')} IS NULL OR {_dec('max_turnover', 18, 2)} IS NOT NULL)
    AND scheme_id IN (SELECT scheme_id FROM schemes_raw WHERE {_date('start_date')} IS NOT NULL AND {_date('end_date')} IS NOT NULL)
)
"""

SCHEME_SLABS_SQL = CREDIT_LAYER_SQL + "SELECT * FROM core_slabs"

PRICE_LIST_HEADERS_SQL = f"""
SELECT DISTINCT price_list_id, {_date('price_list_date')} AS price_list_date, branch_id, {_text('status')} AS status
FROM price_list_headers_raw
WHERE {_date('price_list_date')} IS NOT NULL AND {_text('status')} IS NOT NULL AND branch_id IN (SELECT branch_id FROM branches_raw)
"""

DISTRIBUTOR_PAYMENTS_SQL = CREDIT_LAYER_SQL + """
SELECT d.distributor_name, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(28,2)) AS total_paid,
       CAST(sum(o.total_amount) - coalesce(sum(p.paid), 0) AS DECIMAL(28,2)) AS outstanding
FROM core_distributors d
LEFT JOIN order_totals o ON o.distributor_id = d.distributor_id
LEFT JOIN (SELECT sales_order_id, sum(amount_paid) AS paid FROM core_payments GROUP BY 1) p ON p.sales_order_id = o.sales_order_id
GROUP BY 1
"""

RECEIVABLES_AGEING_SQL = CREDIT_LAYER_SQL + """
, owed AS (
  SELECT o.distributor_id, DATE '2025-12-31' - o.order_date AS age,
         coalesce(o.total_amount, 0) - coalesce((SELECT sum(amount_paid) FROM core_payments p
           WHERE p.sales_order_id = o.sales_order_id AND p.payment_date <= DATE '2025-12-31'), 0) AS amount
  FROM order_totals o WHERE o.order_date <= DATE '2025-12-31'
),
due AS (
  SELECT d.distributor_id, d.credit_limit,
         CAST(coalesce(sum(amount) FILTER (age <= 30), 0) AS DECIMAL(28,2)) AS due_0_30,
         CAST(coalesce(sum(amount) FILTER (age > 30 AND age <= 60), 0) AS DECIMAL(28,2)) AS due_31_60,
         CAST(coalesce(sum(amount) FILTER (age > 60 AND age <= 90), 0) AS DECIMAL(28,2)) AS due_61_90,
         CAST(coalesce(sum(amount) FILTER (age > 90), 0) AS DECIMAL(28,2)) AS due_over_90,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS outstanding
  FROM core_distributors d LEFT JOIN owed USING (distributor_id) GROUP BY 1, 2
)
SELECT distributor_id, due_0_30, due_31_60, due_61_90, due_over_90, outstanding, credit_limit,
       CAST(outstanding > credit_limit AS INT) AS is_over_limit
FROM due
"""

SCHEME_SETTLEMENT_SQL = CREDIT_LAYER_SQL + f"""
, active AS (
  SELECT scheme_id, {_date('start_date')} AS first_day, {_date('end_date')} AS last_day FROM schemes_raw WHERE {_text('is_active')} = '1'
),
turnovers AS (
  SELECT scheme_id, distributor_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS turnover
  FROM (SELECT o.*, (SELECT min(a.scheme_id) FROM active a WHERE o.order_date BETWEEN a.first_day AND a.last_day) AS scheme_id FROM order_totals o)
  WHERE scheme_id IS NOT NULL AND total_amount IS NOT NULL AND order_status IS DISTINCT FROM 'Cancelled'
  GROUP BY 1, 2
)
SELECT t.scheme_id, t.distributor_id, t.turnover, s.slab_name, s.benefit_type, s.benefit_value,
       CASE WHEN s.benefit_type = 'CashbackPercent'
            THEN CAST(round(CAST(t.turnover AS DECIMAL(20,2)) * s.benefit_value * CAST(0.01 AS DECIMAL(2,2)), 2) AS DECIMAL(28,2)) END AS cashback
FROM turnovers t LEFT JOIN core_slabs s ON s.scheme_id = t.scheme_id AND s.min_turnover <= t.turnover
QUALIFY row_number() OVER (PARTITION BY t.scheme_id, t.distributor_id ORDER BY s.min_turnover DESC NULLS LAST, s.scheme_slab_id) = 1
"""

_PLACED_SQL = CORE_LAYER_SQL + """
, placed AS (
  SELECT product_id, coalesce(to_godown_id, from_godown_id) AS godown_id, movement_type, movement_date, quantity, reference_id
  FROM core_movements
)
"""

MONTHLY_CLOSING_STOCK_SQL = _PLACED_SQL + """
, spans AS (
  SELECT product_id, godown_id, date_trunc('month', min(movement_date)) AS first_month,
         (SELECT date_trunc('month', max(movement_date)) FROM placed) AS last_month
  FROM placed GROUP BY 1, 2
),
months AS (
  SELECT product_id, godown_id, unnest(generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM spans
),
flows AS (
  SELECT m.product_id, m.godown_id, m.month, coalesce(sum(quantity) FILTER (movement_type = 'INWARD'), 0) AS came,
         coalesce(sum(quantity) FILTER (movement_type = 'OUTWARD'), 0) AS went
  FROM months m LEFT JOIN placed p
    ON p.product_id = m.product_id AND p.godown_id = m.godown_id AND date_trunc('month', p.movement_date) = m.month
  GROUP BY 1, 2, 3
),
balances AS (
  SELECT *, sum(came - went) OVER (PARTITION BY product_id, godown_id ORDER BY month) AS balance FROM flows
)
SELECT product_id, godown_id, strftime(month, '%Y-%m') AS year_month, CAST(balance - came + went AS BIGINT) AS opening_stock,
       CAST(came AS BIGINT) AS inward_quantity, CAST(went AS BIGINT) AS outward_quantity, CAST(balance AS BIGINT) AS closing_stock
FROM balances
"""

STOCK_AGEING_SQL = _PLACED_SQL + """
, stock AS (
  SELECT product_id, godown_id, sum(CASE movement_type WHEN 'INWARD' THEN quantity ELSE -quantity END) AS on_hand FROM placed GROUP BY 1, 2
),
receipts AS (
  SELECT *, sum(quantity) OVER (PARTITION BY product_id, godown_id ORDER BY movement_date DESC, reference_id DESC) - quantity AS newer
  FROM placed WHERE movement_type = 'INWARD'
)
SELECT r.product_id, r.godown_id, reference_id, movement_date AS received_date, quantity AS received_quantity,
       CAST(least(quantity, on_hand - newer) AS BIGINT) AS remaining_quantity, CAST(DATE '2025-12-31' - movement_date AS INT) AS age_days
FROM receipts r JOIN stock s ON s.product_id = r.product_id AND s.godown_id = r.godown_id
WHERE on_hand > newer
"""

PRODUCT_AFFINITY_SQL = CORE_LAYER_SQL + """
, held AS (SELECT DISTINCT sales_order_id, product_id FROM core_lines),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, p.n AS orders_together, p.n / a.n AS confidence_a_to_b, p.n / b.n AS confidence_b_to_a,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
"""

_LATEST_AT_CLOSE = "QUALIFY row_number() OVER (PARTITION BY m.month, {key} ORDER BY loaded_at DESC) = 1"

# The closed view is found month by month: all that had landed by then, in its latest version.
SALES_RESTATEMENT_SQL = CORE_LAYER_SQL + f"""
, months AS (
  SELECT DISTINCT date_trunc('month', {_date('order_date')}) AS month FROM sales_orders_raw WHERE {_date('order_date')} IS NOT NULL
),
closes AS (SELECT month, month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close FROM months),
orders_then AS (
  SELECT m.month, o.sales_order_id, {_date('o.order_date')} AS order_date, o.distributor_id, o.sales_head_id
  FROM closes m JOIN sales_orders_raw o ON o.loaded_at < m.close {_LATEST_AT_CLOSE.format(key='o.sales_order_id')}
),
lines_then AS (
  SELECT m.month, l.sales_order_id, {_text('l.sku')} AS sku, {_int('l.quantity')} AS quantity,
         {_dec('l.unit_price', 18, 2)} AS unit_price, {_dec('l.discount_percent', 5, 2)} AS discount_percent
  FROM closes m JOIN sales_order_items_raw l ON l.loaded_at < m.close {_LATEST_AT_CLOSE.format(key='l.sales_order_item_id')}
),
closed AS (
  SELECT o.month, count(DISTINCT o.sales_order_id) AS n, sum(CAST(quantity * unit_price * (100 - discount_percent) * 0.01 AS DECIMAL(38,6))) AS sales
  FROM orders_then o JOIN lines_then l ON l.month = o.month AND l.sales_order_id = o.sales_order_id
  WHERE date_trunc('month', o.order_date) = o.month AND quantity > 0 AND unit_price IS NOT NULL AND discount_percent IS NOT NULL
    AND o.distributor_id IN (SELECT distributor_id FROM core_distributors) AND o.sales_head_id IN (SELECT sales_head_id FROM sales_heads_raw)
    AND sku IN (SELECT sku FROM sku_products)
  GROUP BY 1
),
current AS (
  SELECT date_trunc('month', order_date) AS month, count(DISTINCT sales_order_id) AS n, sum(line_total) AS sales
  FROM core_lines JOIN core_orders USING (sales_order_id) GROUP BY 1
)
SELECT strftime(month, '%Y-%m') AS year_month, coalesce(a.n, 0) AS closed_orders, coalesce(b.n, 0) AS current_orders,
       CAST(coalesce(a.sales, 0) AS DECIMAL(38,6)) AS closed_sales, CAST(coalesce(b.sales, 0) AS DECIMAL(38,6)) AS current_sales,
       CAST(coalesce(b.sales, 0) - coalesce(a.sales, 0) AS DECIMAL(38,6)) AS restated_sales
FROM closed a FULL JOIN current b USING (month)
"""

UNPAID_ORDERS_SQL = CREDIT_LAYER_SQL + f"""
, owed AS (
  SELECT o.*, CAST(o.total_amount - coalesce((SELECT sum(amount_paid) FROM core_payments p
           WHERE p.sales_order_id = o.sales_order_id AND p.payment_date <= DATE '2025-12-31'), 0) AS DECIMAL(28,2)) AS amount_due
  FROM order_totals o
)
SELECT o.sales_head_id, {_text('h.sales_head_name')} AS sales_head_name, o.sales_order_id, o.order_number, o.order_date, o.order_status,
       o.distributor_id, d.distributor_name, o.total_amount, o.amount_due, CAST(DATE '2025-12-31' - o.order_date - 30 AS INT) AS days_overdue
FROM owed o JOIN core_distributors d USING (distributor_id) JOIN sales_heads_raw h ON h.sales_head_id = o.sales_head_id
WHERE o.amount_due > 0 AND DATE '2025-12-31' - o.order_date > 30
"""

ORDER_LIFECYCLE_SQL = CREDIT_LAYER_SQL + """
, stages AS (
  SELECT o.*, (SELECT min(dispatch_date) FROM core_dispatches d WHERE d.sales_order_id = o.sales_order_id) AS first_dispatch_date,
         (SELECT max(dispatch_date) FROM core_dispatches d WHERE d.sales_order_id = o.sales_order_id) AS last_dispatch_date,
         CAST(coalesce((SELECT sum(amount_paid) FROM core_payments p WHERE p.sales_order_id = o.sales_order_id), 0) AS DECIMAL(28,2)) AS paid_amount
  FROM order_totals o
),
reached AS (
  SELECT s.sales_order_id, min(p.payment_date) AS fully_paid_date
  FROM stages s JOIN core_payments p USING (sales_order_id)
  WHERE s.total_amount > 0 AND s.total_amount <= (SELECT sum(q.amount_paid) FROM core_payments q
    WHERE q.sales_order_id = p.sales_order_id AND q.payment_date <= p.payment_date)
  GROUP BY 1
)
SELECT sales_order_id, distributor_id, sales_head_id, order_date, order_status, total_amount, first_dispatch_date, last_dispatch_date, paid_amount,
       fully_paid_date, CAST(first_dispatch_date - order_date AS INT) AS days_to_dispatch, CAST(fully_paid_date - order_date AS INT) AS days_to_payment
FROM stages LEFT JOIN reached USING (sales_order_id)
"""
