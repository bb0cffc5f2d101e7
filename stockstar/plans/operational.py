"""Operational views over the core layer.

These answer day-to-day questions straight from core tables: the wide sales detail, the
current stock per godown, yearly distributor performance, cross-region selling and
receivables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.operators.ranking import rank_desc
from stockstar.operators.spread import spread_join
from stockstar.plans.core import LINE_COLUMNS, CoreLayer, product_attributes

SALES_DETAIL_COLUMNS = [
    "sales_order_item_id",
    "sales_order_id",
    "order_number",
    "order_date",
    "order_status",
    "distributor_id",
    "distributor_name",
    "sales_head_id",
    "sales_head_name",
    "branch_id",
    "branch_name",
    "region_name",
    "product_id",
    "sku",
    "product_name",
    "category_name",
    "quantity",
    "unit_price",
    "discount_percent",
    "line_total",
]


def sales_lines(core: CoreLayer) -> DataFrame:
    """Every core line whose order, distributor, selling sales head, that head's branch and
    region, and product all exist, widened with their attributes.

    Selling geography is the sales head's home branch, never the staged sales branch.
    Cancelled orders stay. Besides the sales-detail columns the result carries the
    distributor's own region and owner, which the sales fact needs for its flags.

    Orders take on their distributor, head and branch before they meet their lines. A
    distributor with a large share of all orders therefore never gathers its lines in one task:
    its orders are dealt over several, and the result is spread by order id. Sales heads, branches and products are bounded masters and
    are broadcast; distributors grow with the business and are left to the optimizer's size
    estimate and adaptive execution.
    """
    orders = core.orders_untotalled.select(
        "sales_order_id", "order_number", "order_date", "order_status", "distributor_id", "sales_head_id"
    )
    dists = core.distributors.select(
        "distributor_id",
        "distributor_name",
        F.col("region_name").alias("distributor_region_name"),
        F.col("sales_head_id").alias("distributor_owner_id"),
    )
    heads = F.broadcast(core.sales_heads.select("sales_head_id", "sales_head_name", "branch_id"))
    branches = F.broadcast(
        core.branches.where(F.col("region_name").isNotNull()).select("branch_id", "branch_name", "region_name")
    )
    products = F.broadcast(product_attributes(core.products, "sku", "product_name", "category_name"))
    orders = spread_join(orders, dists, "distributor_id", by="sales_order_id").join(heads, "sales_head_id").join(branches, "branch_id")
    lines = core.current_lines.where(F.col("_line_reason").isNull()).select(*LINE_COLUMNS)
    return lines.join(orders, "sales_order_id").join(products, "product_id")


def sales_detail(core: CoreLayer) -> DataFrame:
    """One wide row per core order line (unrounded line totals)."""
    return sales_lines(core).select(*SALES_DETAIL_COLUMNS)


def movement_godown(col_to: str = "to_godown_id", col_from: str = "from_godown_id"):
    """A movement's godown in the core layer: the receiving godown, else the sending one."""
    return F.coalesce(F.col(col_to), F.col(col_from))


def signed_quantity():
    """Inward adds, outward subtracts, any other movement type adds 0."""
    return (
        F.when(F.col("movement_type") == "INWARD", F.col("quantity"))
        .when(F.col("movement_type") == "OUTWARD", -F.col("quantity"))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def stock_balances(movements: DataFrame) -> DataFrame:
    """Net stock per product and godown; balances may be negative.

    Aggregated on the two ids before any label is attached: one hot godown (most
    receipts go to the central one) only meets a partial aggregate per task.
    """
    return (
        movements.select("product_id", movement_godown().alias("godown_id"), signed_quantity().alias("_signed"))
        .groupBy("product_id", "godown_id")
        .agg(F.sum("_signed").cast("bigint").alias("current_stock"))
    )


def inventory_status(core: CoreLayer, godowns: DataFrame) -> DataFrame:
    """Current stock per product and godown with SKU, product, category and godown names.

    Only godowns of the godown dimension (``godowns``) and loaded products are kept.
    """
    bal = stock_balances(core.movements)
    prods = F.broadcast(product_attributes(core.products, "sku", "product_name", "category_name"))
    gds = F.broadcast(godowns.select("godown_id", "godown_name"))
    return bal.join(prods, "product_id").join(gds, "godown_id").select(
        "product_id", "sku", "product_name", "category_name", "godown_id", "godown_name", "current_stock"
    )


def _not_cancelled(df: DataFrame) -> DataFrame:
    """Orders whose trimmed status is not exactly 'Cancelled', those without a status included."""
    return df.where(~F.col("order_status").eqNullSafe("Cancelled"))


def distributor_performance(core: CoreLayer) -> DataFrame:
    """Yearly distinct orders, unrounded turnover and rank per distributor × selling head,
    cancelled orders excluded. A distributor sold by two heads appears twice."""
    d = _not_cancelled(sales_lines(core)).withColumn("sales_year", F.year("order_date"))
    # The names follow from the ids; as grouping columns they leave the aggregation hashed.
    names = ["distributor_name", "sales_head_name", "branch_id", "region_name"]
    agg = d.groupBy("sales_year", "distributor_id", "sales_head_id", *names).agg(
        F.countDistinct("sales_order_id").alias("total_orders"),
        F.sum("line_total").cast("decimal(38,6)").alias("yearly_turnover"),
    )
    return agg.select(
        F.col("sales_year").cast("int").alias("sales_year"),
        "distributor_id",
        "distributor_name",
        "sales_head_id",
        "sales_head_name",
        "branch_id",
        "region_name",
        "total_orders",
        "yearly_turnover",
        rank_desc(["sales_year"], "yearly_turnover").alias("yearly_rank"),
    )


def cross_region_sales(core: CoreLayer) -> DataFrame:
    """Orders and unrounded turnover per sales head × distributor × year where the selling
    region differs from the distributor's own region (NULL on either side excludes)."""
    d = _not_cancelled(sales_lines(core)).where(F.col("region_name") != F.col("distributor_region_name"))
    d = d.withColumn("sales_year", F.year("order_date").cast("int"))
    d = d.withColumnsRenamed({"region_name": "seller_region", "distributor_region_name": "distributor_region"})
    names = ["sales_head_name", "seller_region", "distributor_name", "distributor_region"]
    return d.groupBy("sales_head_id", "distributor_id", "sales_year", *names).agg(
        F.countDistinct("sales_order_id").alias("total_orders"),
        F.sum("line_total").cast("decimal(38,6)").alias("total_turnover"),
    ).select(
        "sales_head_id",
        "sales_head_name",
        "seller_region",
        "distributor_id",
        "distributor_name",
        "distributor_region",
        "sales_year",
        "total_orders",
        "total_turnover",
    )


def distributor_receivables(distributors: DataFrame, orders: DataFrame, payments: DataFrame, literal: bool = False) -> DataFrame:
    """Total sales, total paid and outstanding per distributor name, cancelled orders included.

    Payments are summed per order before they meet the order, so an order's total counts
    once however many payments it has. ``literal=True`` joins payments row by row instead,
    repeating an order's total once per payment. A distributor without orders has NULL
    sales, 0 paid and NULL outstanding.
    """
    o = orders.select("sales_order_id", "distributor_id", "total_amount")
    if literal:
        paid = payments.select("sales_order_id", F.col("amount_paid").alias("_paid"))
    else:
        paid = payments.groupBy("sales_order_id").agg(F.sum("amount_paid").alias("_paid"))
    per_order = o.join(paid, "sales_order_id", "left")
    joined = distributors.select("distributor_id", "distributor_name").join(per_order, "distributor_id", "left")
    out = joined.groupBy("distributor_name").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_sales"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(28,2)").alias("total_paid"),
    )
    return out.withColumn("outstanding", (F.col("total_sales") - F.col("total_paid")).cast("decimal(28,2)"))
