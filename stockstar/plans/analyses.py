"""Questions asked of the reports: re-aggregations, leaderboards and top-k lists.

Top-k lists filter on the report's rank, so ties at the cut are all kept. A fixed-size
preview (``top_distributors``, ``report_preview``) orders by the period, the measure and
then the full grain, so the rows it keeps are always the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.functions.money import percent_of
from stockstar.plans.reports import movement_label, ownership_label
from stockstar.sources.tables import write_table


def sales_by_ownership(fact_sales: DataFrame) -> DataFrame:
    return (
        fact_sales.withColumn("sales_ownership_status", ownership_label())
        .groupBy("sales_ownership_status")
        .agg(F.count(F.lit(1)).alias("sales_rows"), F.sum("line_total").cast("decimal(24,2)").alias("total_sales"))
    )


def movement_by_label(fact_movements: DataFrame) -> DataFrame:
    return (
        fact_movements.withColumn("movement_type_label", movement_label())
        .groupBy("movement_type_label")
        .agg(
            F.count(F.lit(1)).alias("movement_rows"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("inward_quantity").cast("bigint").alias("total_inward_quantity"),
            F.sum("outward_quantity").cast("bigint").alias("total_outward_quantity"),
        )
    )


def ownership_totals(performance: DataFrame) -> DataFrame:
    """Sum the yearly distributor-by-sales-head report per ownership label; an order is
    counted once per report row it falls in."""
    return performance.groupBy("sales_ownership_status").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_order_lines").cast("bigint").alias("total_order_lines"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(24,2)").alias("total_sales"),
    )


TOP_DISTRIBUTOR_COLUMNS = [
    "year_number",
    "distributor_sales_rank_by_year",
    "distributor_id",
    "distributor_name",
    "sales_head_id",
    "sales_head_name",
    "is_outside_assigned_sales_head",
    "sales_ownership_status",
    "total_sales",
]


def top_distributors(performance: DataFrame, k: int = 10, limit: int | None = 10) -> DataFrame:
    """Rows ranked within the top ``k`` of their year, ordered by year and rank, then cut
    to ``limit`` rows overall (None keeps every year). With the default the first year
    alone fills the ten rows when it has ten ranked rows."""
    ranked = performance.where(F.col("distributor_sales_rank_by_year") <= k).select(*TOP_DISTRIBUTOR_COLUMNS)
    ordered = ranked.orderBy(
        "year_number", "distributor_sales_rank_by_year", "distributor_id", "sales_head_id", "is_outside_assigned_sales_head"
    )
    return ordered.limit(limit) if limit is not None else ordered


def top_products_by_month(product_performance: DataFrame, k: int = 10) -> DataFrame:
    return product_performance.where(F.col("sales_rank_in_month") <= k).select(
        "year_month",
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "total_quantity_sold",
        "total_sales",
        "sales_rank_in_month",
    )


def category_sales_totals(product_performance: DataFrame) -> DataFrame:
    """All-time totals per category summed from the monthly product report, highest sales
    first; an order with two products of one category counts twice."""
    return (
        product_performance.groupBy("category_name")
        .agg(
            F.sum("total_orders").cast("bigint").alias("total_orders"),
            F.sum("total_quantity_sold").cast("bigint").alias("total_quantity_sold"),
            F.sum("total_sales").cast("decimal(24,2)").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), "category_name")
    )


def sales_head_leaderboard(sales_head_performance: DataFrame) -> DataFrame:
    return sales_head_performance.select(
        "year_month",
        "sales_head_name",
        "branch_name",
        "region_name",
        "total_orders",
        "active_distributors",
        F.col("total_quantity").alias("total_quantity_sold"),
        "total_sales",
        "sales_rank_in_month",
    ).orderBy("year_month", "sales_rank_in_month", "sales_head_name")


def fast_moving_products(inventory_product_movement: DataFrame, k: int = 10) -> DataFrame:
    return inventory_product_movement.where(F.col("outward_rank_in_month") <= k).select(
        "year_month", "product_id", "product_name", "category_name", "total_outward_quantity", "outward_rank_in_month"
    )


def slow_moving_products(inventory_product_movement: DataFrame, ratio: float = 0.20, after: str = "2019-12") -> DataFrame:
    """Product-months after ``after`` (compared as text) that received stock but shipped
    strictly less than ``ratio`` of it. The ratio test is exact: ``ratio`` is applied as
    a decimal, never as a double."""
    from decimal import Decimal

    r = F.lit(Decimal(str(ratio)))
    kept = inventory_product_movement.where(
        (F.col("year_month") > F.lit(after))
        & (F.col("total_inward_quantity") > 0)
        & (F.col("total_outward_quantity").cast("decimal(38,0)") < F.col("total_inward_quantity").cast("decimal(38,0)") * r)
    )
    return kept.select(
        "year_month",
        "product_id",
        "product_name",
        "category_name",
        "total_inward_quantity",
        "total_outward_quantity",
        "net_movement_quantity",
        percent_of("total_outward_quantity", "total_inward_quantity").alias("outward_to_inward_percent"),
    ).orderBy("year_month", "outward_to_inward_percent", "product_id")


# Preview orderings: period, main measure descending (names ending in " desc"), then
# the report's grain as a tie-breaker.
PREVIEW_ORDER: dict[str, tuple[list[str], list[str]]] = {
    "distributor_sales_head_performance": (
        ["year_number", "total_sales desc"],
        ["distributor_id", "sales_head_id", "is_outside_assigned_sales_head"],
    ),
    "product_performance": (["year_month", "total_sales desc"], ["product_id"]),
    "sales_head_performance": (["year_month", "total_sales desc"], ["sales_head_id"]),
    "inventory_product_movement": (["year_month", "total_outward_quantity desc"], ["product_id"]),
    "godown_inventory_summary": (
        ["year_month", "godown_name", "net_movement_quantity desc"],
        ["godown_id", "godown_branch", "godown_region", "godown_location", "is_central_godown", "product_id"],
    ),
    "category_performance": (["year_month", "total_sales desc"], ["category_name"]),
    "executive_sales_summary": (["year_month"], []),
}


def preview_ordering(order_by: Sequence[str], grain: Sequence[str]) -> list[Column]:
    cols = []
    for spec in order_by:
        name, _, direction = spec.partition(" ")
        cols.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_first())
    return cols + [F.col(c).asc_nulls_first() for c in grain]


def report_preview(report: DataFrame, order_by: Sequence[str], grain: Sequence[str], n: int | None = 50) -> DataFrame:
    """The first ``n`` rows of a report by period and descending measure, tie-broken by
    the grain so the preview is repeatable (None keeps every row, in order)."""
    ordered = report.orderBy(*preview_ordering(order_by, grain))
    return ordered.limit(n) if n is not None else ordered


def product_affinity(lines: DataFrame, folder: str) -> DataFrame:
    """How often two products are in one order, and how much more often than by chance.

    A product counts once for each order. The distinct products of each order, which are bounded by the
    catalogue, are stored once under ``folder``. Pairs are formed from them without a join and are summed
    before they are shuffled.
    """
    baskets = lines.groupBy("sales_order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = write_table(baskets.select("products"), f"{folder}/baskets")
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    others = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(others).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    total = F.broadcast(baskets.agg(F.count("*").alias("all_orders")))
    out = pairs.join(F.broadcast(orders.toDF("product_a", "orders_a")), "product_a").join(F.broadcast(orders.toDF("product_b", "orders_b")), "product_b").join(total)
    together = F.col("orders_together")
    return out.select(
        "product_a",
        "product_b",
        "orders_together",
        (together / F.col("orders_a")).alias("confidence_a_to_b"),
        (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together.cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
