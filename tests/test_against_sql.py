"""Jobs compared row for row with the DuckDB statements of the same rules.

Run over the small tables and over the odd copy (nulls, repeated rows and keys).
"""

import glob
import os

import duckdb
import pytest

from stockstar import jobs
from stockstar.plans import core_sql, credit_sql, pricing_sql, quality_sql, report_sql

CASES = {
    "order_load": core_sql.ORDER_LINES_SQL,
    "dispatch_load": core_sql.DISPATCHES_SQL,
    "movement_load": core_sql.MOVEMENTS_SQL,
    "sales_detail": core_sql.SALES_DETAIL_SQL,
    "inventory_status": core_sql.INVENTORY_STATUS_SQL,
    "godown_dimension": core_sql.GODOWN_DIMENSION_SQL,
    "price_history_load": core_sql.PRICE_HISTORY_SQL,
    "clean_prices": pricing_sql.CLEAN_PRICES_SQL,
    "price_periods": pricing_sql.PRICE_PERIODS_SQL,
    "sales_fact_build": report_sql.SALES_FACT_SQL,
    "movement_fact_build": report_sql.MOVEMENT_FACT_SQL,
    "distributor_performance": report_sql.DISTRIBUTOR_PERFORMANCE_SQL,
    "cross_region_sales": report_sql.CROSS_REGION_SALES_SQL,
    "product_performance": report_sql.PRODUCT_PERFORMANCE_SQL,
    "sales_head_performance": report_sql.SALES_HEAD_PERFORMANCE_SQL,
    "inventory_product_movement": report_sql.INVENTORY_PRODUCT_MOVEMENT_SQL,
    "executive_sales_summary": report_sql.EXECUTIVE_SALES_SUMMARY_SQL,
    "top_products_by_month": report_sql.TOP_PRODUCTS_BY_MONTH_SQL,
    "distributor_sales_head_performance": report_sql.DISTRIBUTOR_SALES_HEAD_PERFORMANCE_SQL,
    "category_performance": report_sql.CATEGORY_PERFORMANCE_SQL,
    "sales_by_ownership": report_sql.SALES_BY_OWNERSHIP_SQL,
    "ownership_totals": report_sql.OWNERSHIP_TOTALS_SQL,
    "movement_by_label": report_sql.MOVEMENT_BY_LABEL_SQL,
    "fast_moving_products": report_sql.FAST_MOVING_PRODUCTS_SQL,
    "slow_moving_products": report_sql.SLOW_MOVING_PRODUCTS_SQL,
    "movement_type_totals": quality_sql.MOVEMENT_TYPE_TOTALS_SQL,
    "orders_without_dispatch": quality_sql.ORDERS_WITHOUT_DISPATCH_SQL,
    "orders_without_items": quality_sql.ORDERS_WITHOUT_ITEMS_SQL,
    "negative_stock": quality_sql.NEGATIVE_STOCK_SQL,
    "completed_dispatch_coverage": quality_sql.COMPLETED_DISPATCH_COVERAGE_SQL,
    "core_health": quality_sql.CORE_HEALTH_SQL,
    "net_inventory_totals": quality_sql.NET_INVENTORY_TOTALS_SQL,
    "sales_flag_distribution": quality_sql.SALES_FLAG_DISTRIBUTION_SQL,
    "duplicate_staged_ids": quality_sql.DUPLICATE_STAGED_IDS_SQL,
    "blank_product_keys": quality_sql.BLANK_PRODUCT_KEYS_SQL,
    "scheme_slabs_load": credit_sql.SCHEME_SLABS_SQL,
    "price_list_headers_load": credit_sql.PRICE_LIST_HEADERS_SQL,
    "distributor_payments": credit_sql.DISTRIBUTOR_PAYMENTS_SQL,
    "receivables_ageing": credit_sql.RECEIVABLES_AGEING_SQL,
    "unpaid_order_reminders": credit_sql.UNPAID_ORDERS_SQL,
    "order_lifecycle": credit_sql.ORDER_LIFECYCLE_SQL,
    "scheme_settlement": credit_sql.SCHEME_SETTLEMENT_SQL,
    "monthly_closing_stock": credit_sql.MONTHLY_CLOSING_STOCK_SQL,
    "stock_ageing": credit_sql.STOCK_AGEING_SQL,
    "product_affinity": credit_sql.PRODUCT_AFFINITY_SQL,
    "sales_restatement": credit_sql.SALES_RESTATEMENT_SQL,
    "category_sales_totals": report_sql.CATEGORY_SALES_TOTALS_SQL,
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        got = sorted((tuple(r) for r in df.collect()), key=_key)
        con = _duck(folder)
        cur = con.execute(CASES[name])
        names = [d[0] for d in cur.description]
        want = sorted((tuple(r) for r in cur.fetchall()), key=_key)
        assert df.columns == names, (folder, df.columns, names)
        assert len(got) == len(want), (folder, len(got), len(want))
        assert got == want, folder
