"""Pricing preparation stated in DuckDB SQL over the raw tables, for tests of
:mod:`stockstar.plans.prepare`."""

from __future__ import annotations

from stockstar.plans.core_sql import CORE_LAYER_SQL

CLEAN_PRICES_SQL = """
WITH kept AS (
  SELECT product_id, base_price, regexp_replace(coalesce(base_price, ''), '[^0-9.]', '', 'g') AS digits
  FROM products_raw
)
SELECT product_id, base_price,
       CASE WHEN length(digits) - length(replace(digits, '.', '')) > 1 THEN NULL
            WHEN digits = '' THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(round(try_cast(digits AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS clean_price,
       CASE WHEN length(digits) - length(replace(digits, '.', '')) > 1 THEN 1 ELSE 0 END AS rejected
FROM kept
"""

PRICE_PERIODS_SQL = CORE_LAYER_SQL + """
, points AS (
  SELECT product_id, effective_from_date, unit_price FROM core_price_history
  QUALIFY row_number() OVER (PARTITION BY product_id, effective_from_date ORDER BY price_history_id) = 1
)
SELECT product_id, effective_from_date,
       coalesce(CAST(lead(effective_from_date) OVER (PARTITION BY product_id ORDER BY effective_from_date) - INTERVAL 1 DAY AS DATE),
                DATE '2025-12-31') AS effective_to_date,
       unit_price, 'All Branches' AS price_list_branch
FROM points
"""
