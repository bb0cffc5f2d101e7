"""Reporting views over the star.

Each report aggregates the fact on its ids and a ``yyyyMM`` month key computed from the
date key, then attaches month, product, godown or sales-head labels to the far smaller
aggregate (month labels by expression, the others through broadcast lookups of the
bounded dimensions). Ranks are competition ranks within the
period (ties share a rank and leave a gap). Every function takes any object with the
star's dimension and fact attributes, so the same code runs over a star built on the fly
(``StarLayer``) or over stored tables (``StoredStar``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockstar.functions.money import divide_half_up, percent_of
from stockstar.operators.ranking import rank_desc
from stockstar.plans.core import product_attributes
from stockstar.plans.star import DAY_COLUMNS, MONTH_COLUMNS, month_columns, month_key_of

OUTSIDE_LABEL = "Outside Assigned Sales Head"
WITHIN_LABEL = "Within Assigned Sales Head"


# Expressions that published views share with the DataFrames are SQL text.
OWNERSHIP_LABEL = f"CASE WHEN is_outside_assigned_sales_head = 1 THEN '{OUTSIDE_LABEL}' ELSE '{WITHIN_LABEL}' END"
MOVEMENT_LABEL = "CASE movement_type WHEN 'INWARD' THEN 'Stock In' WHEN 'OUTWARD' THEN 'Stock Out' ELSE 'Other Movement' END"


def ownership_label() -> F.Column:
    return F.expr(OWNERSHIP_LABEL)


def movement_label() -> F.Column:
    return F.expr(MOVEMENT_LABEL)


def _mean6(c: str) -> F.Column:
    """Unweighted mean rounded half up to 6 decimals."""
    return F.avg(c).cast("decimal(18,6)")


# ---------------------------------------------------------------- R1, R2: widened facts


@dataclass(frozen=True)
class WideReport:
    """A fact widened row for row: ``lookups`` (key, kind of join, table) are joined to it one after the other, and
    ``columns`` are SQL expressions over the result. It can be read as a DataFrame or published as a view."""

    fact: DataFrame
    lookups: list[tuple[str, str, DataFrame]]
    columns: list[str]

    def rows(self) -> DataFrame:
        out = self.fact
        for key, how, table in self.lookups:
            out = out.join(table, key, how)
        return out.selectExpr(*self.columns)

    def query(self, fact_path: str, lookup_paths: list[str]) -> str:
        """The same rows as SQL text over the fact and the lookups as stored at these paths."""
        joins = [f"{how.upper()} JOIN parquet.`{path}` USING ({key})" for (key, how, _), path in zip(self.lookups, lookup_paths)]
        return f"SELECT {', '.join(self.columns)} FROM parquet.`{fact_path}` {' '.join(joins)}"


def sales_analysis(star) -> DataFrame:
    """The sales fact widened row for row with calendar, product, distributor, assigned
    and actual sales head, selling geography and the ownership and base-region labels."""
    return wide_sales(star).rows()


def wide_sales(star) -> WideReport:
    day = F.broadcast(star.dim_date.select(*DAY_COLUMNS).withColumnRenamed("date_key", "order_date_key"))
    prod = F.broadcast(product_attributes(star.dim_product, "sku", "product_name", "category_id", "category_name"))
    dist = star.dim_distributor.select(
        "distributor_id",
        "distributor_name",
        F.col("city").alias("distributor_city"),
        F.col("state_name").alias("distributor_state"),
        F.col("broad_region_name").alias("distributor_region"),
        F.col("credit_limit").alias("distributor_credit_limit"),
        F.col("activity_tier").alias("distributor_activity_tier"),
        "assigned_sales_head_id",
        "assigned_sales_head_name",
        "assigned_sales_head_branch",
        "assigned_sales_head_base_region",
    )
    head = F.broadcast(
        star.dim_sales_head.select(
            "sales_head_id",
            F.col("sales_head_name").alias("actual_sales_head_name"),
            F.col("branch_name").alias("actual_sales_head_branch"),
            F.col("region_name").alias("actual_sales_head_region"),
        )
    )
    geo = F.broadcast(
        star.dim_geography.select(
            "branch_id",
            F.col("branch_name").alias("selling_branch_name"),
            F.col("region_name").alias("selling_region_name"),
        )
    )
    lookups = [("order_date_key", day), ("product_id", prod), ("distributor_id", dist), ("sales_head_id", head), ("branch_id", geo)]
    return WideReport(
        star.fact_sales,
        [(key, "inner", table) for key, table in lookups],
        [
            "fact_sales_key",
            "sales_order_id",
            "sales_order_item_id",
            "order_number",
            "order_date_key",
            *[c for c in DAY_COLUMNS if c != "date_key"],
            "product_id",
            "sku",
            "product_name",
            "category_id",
            "category_name",
            "distributor_id",
            "distributor_name",
            "distributor_city",
            "distributor_state",
            "distributor_region",
            "distributor_credit_limit",
            "distributor_activity_tier",
            "assigned_sales_head_id",
            "assigned_sales_head_name",
            "assigned_sales_head_branch",
            "assigned_sales_head_base_region",
            "sales_head_id AS actual_sales_head_id",
            "actual_sales_head_name",
            "actual_sales_head_branch",
            "actual_sales_head_region",
            "branch_id AS selling_branch_id",
            "selling_branch_name",
            "selling_region_name",
            "quantity",
            "unit_price",
            "discount_percent",
            "line_total",
            "order_status",
            "is_cross_base_region_sale",
            "is_outside_assigned_sales_head",
            f"{OWNERSHIP_LABEL} AS sales_ownership_status",
            "CASE WHEN is_cross_base_region_sale = 1 THEN 'Cross Base Region' ELSE 'Same Base Region' END AS base_region_status",
        ],
    )


GODOWN_ATTRIBUTES = [
    ("godown_id", "godown_id"),
    ("godown_name", "godown_name"),
    ("godown_branch", "branch_name"),
    ("godown_region", "region_name"),
    ("godown_location", "location"),
    ("is_central_godown", "is_central"),
]


def _godown_side(star, prefix: str) -> DataFrame:
    g = star.dim_godown
    return F.broadcast(
        g.select(
            F.col("godown_id").alias(f"{prefix}_godown_id"),
            *[F.col(src).alias(f"{prefix}_{name}") for name, src in GODOWN_ATTRIBUTES if name != "godown_id"],
        )
    )


def effective_godown(name: str) -> str:
    """The effective godown's attribute ``name``, as SQL text: the receiving godown for inward, the
    sending godown for outward, and otherwise the receiving one if known, attribute by
    attribute (so a transfer can mix the two godowns)."""
    return f"CASE movement_type WHEN 'INWARD' THEN to_{name} WHEN 'OUTWARD' THEN from_{name} ELSE coalesce(to_{name}, from_{name}) END"


def inventory_movement_analysis(star) -> DataFrame:
    """The movement fact widened row for row with calendar, product, both godowns'
    attributes, the movement label and the effective godown's name, region and branch."""
    return wide_movements(star).rows()


def wide_movements(star) -> WideReport:
    fact = star.fact_inventory_movement
    day = F.broadcast(star.dim_date.select(*DAY_COLUMNS).withColumnRenamed("date_key", "movement_date_key"))
    prod = F.broadcast(product_attributes(star.dim_product, "sku", "product_name", "category_id", "category_name"))
    lookups = [("movement_date_key", "inner", day), ("product_id", "inner", prod)]
    lookups += [(f"{side}_godown_id", "left", _godown_side(star, side)) for side in ("from", "to")]
    side_cols = [f"{p}_{n}" for p in ("from", "to") for n, _ in GODOWN_ATTRIBUTES if n != "godown_id"]
    extra = ["movement_id"] if "movement_id" in fact.columns else []
    columns = [
        *extra,
        "movement_date_key",
        *[c for c in DAY_COLUMNS if c != "date_key"],
        "product_id",
        "sku",
        "product_name",
        "category_id",
        "category_name",
        "movement_type",
        f"{MOVEMENT_LABEL} AS movement_type_label",
        "quantity",
        "inward_quantity",
        "outward_quantity",
        "reference_id",
        "from_godown_id",
        "to_godown_id",
        *side_cols,
        f"{effective_godown('godown_name')} AS effective_godown_name",
        f"{effective_godown('godown_region')} AS effective_godown_region",
        f"{effective_godown('godown_branch')} AS effective_godown_branch",
    ]
    return WideReport(fact, lookups, columns)


# ---------------------------------------------------------------- R3-R5: sales performance


# Flags of a sales fact, each true for one line of an order: of all its lines, of those of a category, or of a product.
ORDER_FLAGS = ("counts_order", "counts_category_order", "counts_product_order")


def flag_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``ORDER_FLAGS``. Orders are then counted by adding up flags, while counting distinct ids would
    move a row for nearly every order once for each report. An order has one date, distributor and sales head."""
    same = Window.partitionBy("sales_order_id").orderBy("category_name", "product_id")
    first = F.row_number().over(same) == 1
    changes = lambda c: first | ~F.lag(c).over(same).eqNullSafe(F.col(c))
    flags = [first, changes("category_name"), first | changes("category_name") | changes("product_id")]
    categories = F.broadcast(product_attributes(products, "category_name"))
    return fact.join(categories, "product_id", "left").withColumns(dict(zip(ORDER_FLAGS, flags))).select(*fact.columns, *ORDER_FLAGS)


def _orders(fact: DataFrame, flag: str = "counts_order") -> F.Column:
    """The number of distinct orders, by flags if the fact has them (see ``flag_orders``)."""
    return F.count_if(flag) if flag in fact.columns else F.countDistinct("sales_order_id")


def distributor_sales_head_performance(star) -> DataFrame:
    """Per order year × distributor × actual sales head × ownership flag: distinct orders,
    lines, quantity, sales, mean line, ownership label and a within-year sales rank."""
    f = star.fact_sales.withColumn("year_number", F.floor(F.col("order_date_key") / 10000).cast("int"))
    agg = f.groupBy("year_number", "distributor_id", "sales_head_id", "is_outside_assigned_sales_head").agg(
        _orders(f).alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_total").cast("decimal(24,2)").alias("total_sales"),
        _mean6("line_total").alias("avg_line_sales"),
    )
    dist = star.dim_distributor.select("distributor_id", "distributor_name")
    head = F.broadcast(star.dim_sales_head.select("sales_head_id", "sales_head_name"))
    return agg.join(dist, "distributor_id").join(head, "sales_head_id").select(
        "year_number",
        "distributor_id",
        "distributor_name",
        "sales_head_id",
        "sales_head_name",
        "is_outside_assigned_sales_head",
        ownership_label().alias("sales_ownership_status"),
        "total_orders",
        "total_order_lines",
        "total_quantity",
        "total_sales",
        "avg_line_sales",
        rank_desc(["year_number"], "total_sales").alias("distributor_sales_rank_by_year"),
    )


def product_performance(star) -> DataFrame:
    """Per month × product: distinct orders, lines, quantity, sales, mean price, discount
    and line; ranks within the month by sales and by quantity.

    Of an order's lines with the same product one counts the order, so that no task holds
    the sums of every order and product at once."""
    f = star.fact_sales.withColumn("month_key", month_key_of("order_date_key"))
    if "counts_product_order" not in f.columns:
        same = Window.partitionBy("sales_order_id", "month_key", "product_id").orderBy("sales_order_id")
        f = f.withColumn("counts_product_order", F.col("sales_order_id").isNotNull() & (F.row_number().over(same) == 1))
    agg = f.groupBy("month_key", "product_id").agg(
        F.count_if("counts_product_order").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("line_total").cast("decimal(24,2)").alias("total_sales"),
        _mean6("unit_price").alias("avg_unit_price"),
        _mean6("discount_percent").alias("avg_discount_percent"),
        _mean6("line_total").alias("avg_line_sales"),
    )
    prod = F.broadcast(product_attributes(star.dim_product, "sku", "product_name", "category_name"))
    return agg.join(prod, "product_id").select(
        *month_columns(),
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "total_orders",
        "total_order_lines",
        "total_quantity_sold",
        "total_sales",
        "avg_unit_price",
        "avg_discount_percent",
        "avg_line_sales",
        rank_desc(["month_key"], "total_sales").alias("sales_rank_in_month"),
        rank_desc(["month_key"], "total_quantity_sold").alias("quantity_rank_in_month"),
    )


def sales_head_performance(star) -> DataFrame:
    """Per month × selling sales head: distinct orders and active distributors, lines,
    quantity, sales, mean line; ranks within the month by sales and by quantity.

    Lines are summed per order and orders per distributor first, so that counting both needs no
    copies of the fact's rows."""
    f = star.fact_sales.withColumn("month_key", month_key_of("order_date_key"))
    sums = [F.sum(c).alias(c) for c in ("n_lines", "quantity", "line_total")]
    f = f.withColumn("n_lines", F.lit(1))
    if "counts_order" in f.columns:
        orders, n_orders = f, F.count_if("counts_order")
    else:
        orders, n_orders = f.groupBy("sales_order_id", "month_key", "sales_head_id", "distributor_id").agg(*sums), F.count(F.lit(1))
    buyers = orders.groupBy("month_key", "sales_head_id", "distributor_id").agg(n_orders.alias("n_orders"), *sums)
    agg = buyers.groupBy("month_key", "sales_head_id").agg(
        F.sum("n_orders").alias("total_orders"),
        F.sum("n_lines").alias("total_order_lines"),
        F.count(F.lit(1)).alias("active_distributors"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_total").cast("decimal(24,2)").alias("total_sales"),
    )
    agg = agg.withColumn("avg_line_sales", divide_half_up("total_sales", "total_order_lines", 2, 6, "decimal(18,6)"))
    head = F.broadcast(star.dim_sales_head.select("sales_head_id", "sales_head_name", "branch_name", "region_name"))
    return agg.join(head, "sales_head_id").select(
        *month_columns(),
        "sales_head_id",
        "sales_head_name",
        "branch_name",
        "region_name",
        "total_orders",
        "total_order_lines",
        "active_distributors",
        "total_quantity",
        "total_sales",
        "avg_line_sales",
        rank_desc(["month_key"], "total_sales").alias("sales_rank_in_month"),
        rank_desc(["month_key"], "total_quantity").alias("quantity_rank_in_month"),
    )


# ---------------------------------------------------------------- R6, R7: stock flow


def _flow_aggs() -> list:
    return [
        F.sum("inward_quantity").cast("bigint").alias("total_inward_quantity"),
        F.sum("outward_quantity").cast("bigint").alias("total_outward_quantity"),
    ]


def _net() -> F.Column:
    return (F.col("total_inward_quantity") - F.col("total_outward_quantity")).cast("bigint")


def inventory_product_movement(star) -> DataFrame:
    """Per month × product: movement rows and quantity (every type), inward, outward, net
    and row counts by direction; ranks within the month by outward, inward and net."""
    f = star.fact_inventory_movement.withColumn("month_key", month_key_of("movement_date_key"))
    agg = f.groupBy("month_key", "product_id").agg(
        F.count(F.lit(1)).alias("total_movement_rows"),
        F.sum("quantity").cast("bigint").alias("total_movement_quantity"),
        *_flow_aggs(),
        F.count_if(F.col("movement_type") == "INWARD").alias("inward_rows"),
        F.count_if(F.col("movement_type") == "OUTWARD").alias("outward_rows"),
    ).withColumn("net_movement_quantity", _net())
    prod = F.broadcast(product_attributes(star.dim_product, "sku", "product_name", "category_name"))
    return agg.join(prod, "product_id").select(
        *month_columns(),
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "total_movement_rows",
        "total_movement_quantity",
        "total_inward_quantity",
        "total_outward_quantity",
        "net_movement_quantity",
        "inward_rows",
        "outward_rows",
        rank_desc(["month_key"], "total_outward_quantity").alias("outward_rank_in_month"),
        rank_desc(["month_key"], "total_inward_quantity").alias("inward_rank_in_month"),
        rank_desc(["month_key"], "net_movement_quantity").alias("net_rank_in_month"),
    )


def godown_inventory_summary(star) -> DataFrame:
    """Per month × effective godown (six attributes) × product: rows, inward, outward and
    the month's net. A NULL branch is 'Central Warehouse' and a NULL region 'Central'.

    The fact is first reduced on its keys (month, direction, both godown keys, product);
    the attribute-by-attribute godown choice then runs on that small aggregate, and a
    second aggregation groups by the resulting labels.
    """
    f = star.fact_inventory_movement.withColumn("month_key", month_key_of("movement_date_key"))
    kind = F.when(F.col("movement_type").isin("INWARD", "OUTWARD"), F.col("movement_type")).otherwise(F.lit("OTHER"))
    pre = f.groupBy("month_key", kind.alias("movement_type"), "from_godown_id", "to_godown_id", "product_id").agg(
        F.count(F.lit(1)).alias("movement_rows"), *_flow_aggs()
    )
    g = star.dim_godown
    sides = pre
    for prefix in ("from", "to"):
        # The dimension's own id is kept as an attribute (NULL on a miss), so the
        # lookup key is renamed apart from it.
        side = g.select(
            F.col("godown_id").alias(f"_{prefix}_key"),
            *[F.col(src).alias(f"{prefix}_{name}_attr") for name, src in GODOWN_ATTRIBUTES],
        )
        sides = sides.join(F.broadcast(side), F.col(f"{prefix}_godown_id") == F.col(f"_{prefix}_key"), "left")
    sides = sides.drop("from_godown_id", "to_godown_id", "_from_key", "_to_key").withColumnsRenamed(
        {f"{p}_{name}_attr": f"{p}_{name}" for p in ("from", "to") for name, _ in GODOWN_ATTRIBUTES}
    )
    labelled = sides.select(
        "month_key",
        "product_id",
        "movement_rows",
        "total_inward_quantity",
        "total_outward_quantity",
        F.expr(effective_godown("godown_id")).alias("godown_id"),
        F.expr(effective_godown("godown_name")).alias("godown_name"),
        F.coalesce(F.expr(effective_godown("godown_branch")), F.lit("Central Warehouse")).alias("godown_branch"),
        F.coalesce(F.expr(effective_godown("godown_region")), F.lit("Central")).alias("godown_region"),
        F.expr(effective_godown("godown_location")).alias("godown_location"),
        F.expr(effective_godown("is_central_godown")).alias("is_central_godown"),
    )
    grain = ["month_key", "godown_id", "godown_name", "godown_branch", "godown_region", "godown_location", "is_central_godown", "product_id"]
    agg = labelled.groupBy(*grain).agg(
        F.sum("movement_rows").cast("bigint").alias("movement_rows"),
        F.sum("total_inward_quantity").cast("bigint").alias("total_inward_quantity"),
        F.sum("total_outward_quantity").cast("bigint").alias("total_outward_quantity"),
    ).withColumn("net_movement_quantity", _net())
    prod = F.broadcast(product_attributes(star.dim_product, "sku", "category_name"))
    return agg.join(prod, "product_id").select(
        *month_columns(),
        "godown_id",
        "godown_name",
        "godown_branch",
        "godown_region",
        "godown_location",
        "is_central_godown",
        "product_id",
        "sku",
        "category_name",
        "movement_rows",
        "total_inward_quantity",
        "total_outward_quantity",
        "net_movement_quantity",
    )


# ---------------------------------------------------------------- R8, R9: sales beside stock


def category_performance(star) -> DataFrame:
    """Per month × category: sales measures beside stock flow, a missing side as 0;
    outward-to-inward percentage (NULL without inward) and monthly ranks by sales and
    by outward. Each fact is aggregated on its own before the full outer join."""
    cats = F.broadcast(product_attributes(star.dim_product, "category_name"))
    fact = star.fact_sales
    sales = (
        fact.withColumn("month_key", month_key_of("order_date_key"))
        .join(cats, "product_id")
        .groupBy("month_key", "category_name")
        .agg(
            _orders(fact, "counts_category_order").alias("total_orders"),
            F.count(F.lit(1)).alias("total_order_lines"),
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.sum("line_total").cast("decimal(24,2)").alias("total_sales"),
        )
    )
    stock = (
        star.fact_inventory_movement.withColumn("month_key", month_key_of("movement_date_key"))
        .join(cats, "product_id")
        .groupBy("month_key", "category_name")
        .agg(*_flow_aggs())
    )
    both = sales.join(stock, ["month_key", "category_name"], "full")
    zero = {
        "total_orders": "bigint",
        "total_order_lines": "bigint",
        "total_quantity_sold": "bigint",
        "total_sales": "decimal(24,2)",
        "total_inward_quantity": "bigint",
        "total_outward_quantity": "bigint",
    }
    both = both.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t) for c, t in zero.items()})
    both = both.withColumn("net_movement_quantity", _net())
    return both.select(
        *month_columns(),
        "category_name",
        "total_orders",
        "total_order_lines",
        "total_quantity_sold",
        "total_sales",
        "total_inward_quantity",
        "total_outward_quantity",
        "net_movement_quantity",
        percent_of("total_outward_quantity", "total_inward_quantity").alias("outward_to_inward_percent"),
        rank_desc(["month_key"], "total_sales").alias("sales_rank_in_month"),
        rank_desc(["month_key"], "total_outward_quantity").alias("outward_rank_in_month"),
    )


def executive_sales_summary(star) -> DataFrame:
    """One row per month: distinct orders, distributors, products and sales heads; lines,
    quantity, sales, mean line, average order value; stock flow. Missing counts and sums
    are 0, missing averages NULL."""
    fact = star.fact_sales
    sales = (
        fact.withColumn("month_key", month_key_of("order_date_key"))
        .groupBy("month_key")
        .agg(
            _orders(fact).alias("total_orders"),
            F.countDistinct("distributor_id").alias("active_distributors"),
            F.countDistinct("product_id").alias("active_products"),
            F.countDistinct("sales_head_id").alias("active_sales_heads"),
            F.count(F.lit(1)).alias("total_order_lines"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("line_total").cast("decimal(24,2)").alias("total_sales"),
            _mean6("line_total").alias("avg_line_sales"),
        )
        .withColumn("avg_order_value", divide_half_up("total_sales", "total_orders", 2, 2, "decimal(18,2)"))
    )
    stock = (
        star.fact_inventory_movement.withColumn("month_key", month_key_of("movement_date_key"))
        .groupBy("month_key")
        .agg(*_flow_aggs())
    )
    both = sales.join(stock, "month_key", "full")
    zero = {
        "total_orders": "bigint",
        "active_distributors": "bigint",
        "active_products": "bigint",
        "active_sales_heads": "bigint",
        "total_order_lines": "bigint",
        "total_quantity": "bigint",
        "total_sales": "decimal(24,2)",
        "total_inward_quantity": "bigint",
        "total_outward_quantity": "bigint",
    }
    both = both.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t) for c, t in zero.items()})
    both = both.withColumn("net_movement_quantity", _net())
    return both.select(
        *month_columns(),
        "total_orders",
        "active_distributors",
        "active_products",
        "active_sales_heads",
        "total_order_lines",
        "total_quantity",
        "total_sales",
        "avg_line_sales",
        "avg_order_value",
        "total_inward_quantity",
        "total_outward_quantity",
        "net_movement_quantity",
    )


def approx_monthly_activity(star, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct orders, distributors, products and sales heads per month with
    HyperLogLog++ sketches; one partial sketch per task, merged after the shuffle, so the
    cost does not grow with the number of distinct values. ``relative_sd`` 0.01 keeps the
    estimates well inside 5% of the exact counts."""
    f = star.fact_sales.withColumn("month_key", month_key_of("order_date_key"))
    agg = f.groupBy("month_key").agg(
        F.approx_count_distinct("sales_order_id", relative_sd).alias("approx_orders"),
        F.approx_count_distinct("distributor_id", relative_sd).alias("approx_distributors"),
        F.approx_count_distinct("product_id", relative_sd).alias("approx_products"),
        F.approx_count_distinct("sales_head_id", relative_sd).alias("approx_sales_heads"),
    )
    return agg.select(
        month_columns()[3], "approx_orders", "approx_distributors", "approx_products", "approx_sales_heads"
    )


REPORTS = {
    "sales_analysis": sales_analysis,
    "inventory_movement_analysis": inventory_movement_analysis,
    "distributor_sales_head_performance": distributor_sales_head_performance,
    "product_performance": product_performance,
    "sales_head_performance": sales_head_performance,
    "inventory_product_movement": inventory_product_movement,
    "godown_inventory_summary": godown_inventory_summary,
    "category_performance": category_performance,
    "executive_sales_summary": executive_sales_summary,
}

# Reports that widen a fact row for row, with the name of that fact.
WIDE_REPORTS = {"sales_analysis": ("fact_sales", wide_sales), "inventory_movement_analysis": ("fact_inventory_movement", wide_movements)}
