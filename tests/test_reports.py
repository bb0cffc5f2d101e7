"""Reports over facts made up for the test."""

from decimal import Decimal
from types import SimpleNamespace

from stockstar.plans import reports


def test_product_report_counts_an_order_once_without_grouping_by_order(spark):
    # Order 1 has two lines of product 5, and order 3 is in another month.
    rows = [(1, 20240105, 5, 2, 10), (1, 20240105, 5, 1, 30), (1, 20240105, 6, 1, 7), (2, 20240120, 5, 4, 20), (3, 20240201, 5, 1, 5)]
    facts = spark.createDataFrame(rows, "sales_order_id long, order_date_key int, product_id long, quantity long, line_total int")
    facts = facts.selectExpr("*", "cast(line_total as decimal(12,2)) as unit_price", "cast(0 as decimal(5,2)) as discount_percent")
    facts = facts.withColumn("line_total", facts["line_total"].cast("decimal(14,2)"))
    products = spark.createDataFrame([(5, "A", "Lamp A", "Lamp"), (6, "B", "Lamp B", "Lamp")], "product_id long, sku string, product_name string, category_name string")
    report = reports.product_performance(SimpleNamespace(fact_sales=facts, dim_product=products))

    measures = ("year_month", "product_id", "total_orders", "total_order_lines", "total_quantity_sold", "total_sales", "avg_line_sales", "sales_rank_in_month")
    assert sorted(tuple(r) for r in report.select(*measures).collect()) == [
        ("2024-01", 5, 2, 3, 7, Decimal(60), Decimal(20), 1),
        ("2024-01", 6, 1, 1, 1, Decimal(7), Decimal(7), 2),
        ("2024-02", 5, 1, 1, 1, Decimal(5), Decimal(5), 1),
    ]
    # A group for each order and product would hold nearly every line's sums in memory.
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "sales_order_id" in line]
