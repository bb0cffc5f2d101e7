"""Data-quality checks and reconciliation between layers.

Every check returns rows a person (or a gate) can act on. Where two numbers should
agree, both are returned with their difference. Counts that must appear even when zero
are produced from one-row aggregates, so an empty input still yields the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.functions.parse import clean_text
from stockstar.plans.core import product_attributes
from stockstar.plans.operational import movement_godown, signed_quantity
from stockstar.sources.staging import RAW_ID, SKU_TABLES


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_totals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` (a broadcast
    lookup on a constant key, as a scalar subquery would do)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the given label columns and ``row_count`` of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


# ---------------------------------------------------------------- staging profile


def staging_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: all rows, distinct first-column values seen more than once, and rows
    whose SKU is NULL or only spaces (0 for tables without a SKU)."""
    parts = []
    for name, df in raw.items():
        id_col = RAW_ID[name]
        blank = (F.col("sku").isNull() | (F.trim(F.col("sku")) == "")) if name in SKU_TABLES else F.lit(False)
        per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"), F.count_if(blank).alias("_blank"))
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_ids"),
                F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("blank_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "repeated_ids", "blank_keys")
        )
    return _union(parts)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with ``duplicate_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count")).where(F.col("duplicate_count") > 1)


def duplicate_staged_ids(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    parts = []
    for name, df in (("sales_orders_raw", orders_raw), ("sales_order_items_raw", items_raw)):
        id_col = RAW_ID[name]
        parts.append(
            duplicate_keys(df, [id_col]).select(F.lit(name).alias("table_name"), F.col(id_col).alias("id"), "duplicate_count")
        )
    return _union(parts)


def blank_keys(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is NULL, empty or only spaces (repeats kept)."""
    return df.where(F.col(col).isNull() | (F.trim(F.col(col)) == "")).select(*keep)


def value_distribution(df: DataFrame, col: str, attribute: str) -> DataFrame:
    """Rows per trimmed value of ``col`` (blank and NULL together as NULL), largest first."""
    return (
        df.select(clean_text(col).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(attribute).alias("attribute"), "value", "row_count")
    )


# ---------------------------------------------------------------- core checks


def movement_type_totals(movements: DataFrame) -> DataFrame:
    return movements.groupBy("movement_type").agg(
        F.count(F.lit(1)).alias("movement_rows"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def orders_without_dispatch(orders: DataFrame, dispatches: DataFrame) -> DataFrame:
    return (
        orders.join(dispatches.select("sales_order_id"), "sales_order_id", "left_anti")
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def orders_without_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.join(lines.select("sales_order_id"), "sales_order_id", "left_anti").select("sales_order_id", "order_number")


def negative_stock(movements: DataFrame, products: DataFrame, godowns: DataFrame) -> DataFrame:
    """Balances below zero per SKU × product name × godown name. Movements at godowns the
    dimension does not know are kept with a NULL name; godowns sharing a name are one group.
    Balances are first summed per product and godown id, then labelled and regrouped."""
    per_id = (
        movements.select("product_id", movement_godown().alias("godown_id"), signed_quantity().alias("_signed"))
        .groupBy("product_id", "godown_id")
        .agg(F.sum("_signed").alias("_balance"))
    )
    labelled = per_id.join(F.broadcast(product_attributes(products, "sku", "product_name")), "product_id").join(
        F.broadcast(godowns.select("godown_id", "godown_name")), "godown_id", "left"
    )
    return (
        labelled.groupBy("sku", "product_name", "godown_name")
        .agg(F.sum("_balance").cast("bigint").alias("current_stock"))
        .where(F.col("current_stock") < 0)
    )


def completed_dispatch_coverage(orders: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Completed orders paired with each of their dispatches (or none), counted per state;
    both states appear, zeros included."""
    pairs = orders.where(F.col("order_status") == "Completed").select("sales_order_id").join(
        dispatches.select("sales_order_id", F.lit(1).alias("_has")), "sales_order_id", "left"
    )
    one = pairs.agg(
        F.count_if(F.col("_has").isNotNull()).alias("with_dispatch"),
        F.count_if(F.col("_has").isNull()).alias("without_dispatch"),
    )
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("With Dispatch").alias("dispatch_state"), F.col("with_dispatch").alias("row_count")),
                F.struct(F.lit("Without Dispatch").alias("dispatch_state"), F.col("without_dispatch").alias("row_count")),
            )
        ).alias("s")
    ).select("s.dispatch_state", F.col("s.row_count").cast("bigint").alias("row_count"))


def core_health(orders: DataFrame, lines: DataFrame, products: DataFrame, distributors: DataFrame, sales_heads: DataFrame) -> DataFrame:
    """Three named counts, zeros included."""
    no_items = orders.join(lines.select("sales_order_id"), "sales_order_id", "left_anti")
    no_product = lines.join(F.broadcast(products.select("product_id")), "product_id", "left_anti")
    dist_ok = distributors.select("distributor_id", F.lit(True).alias("_d"))
    head_ok = F.broadcast(sales_heads.select("sales_head_id", F.lit(True).alias("_h")))
    bad_refs = (
        orders.join(dist_ok, "distributor_id", "left")
        .join(head_ok, "sales_head_id", "left")
        .where(F.col("_d").isNull() | F.col("_h").isNull())
    )

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("issue_count")).select(F.lit(name).alias("check_name"), "issue_count")

    return _union([named(no_items, "OrdersWithoutItems"), named(no_product, "ItemsWithoutProduct"), named(bad_refs, "BadOrderReferences")])


# ---------------------------------------------------------------- star checks


def reconcile_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]], label: str = "dimension") -> DataFrame:
    """Core count beside star count per name, with star − core."""
    parts = []
    for name, core_df, star_df in pairs:
        parts.append(core_df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias(label), F.lit("core").alias("_side"), "_n"))
        parts.append(star_df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias(label), F.lit("star").alias("_side"), "_n"))
    return (
        _union(parts)
        .groupBy(label)
        .agg(
            F.sum(F.when(F.col("_side") == "core", F.col("_n"))).cast("bigint").alias("core_count"),
            F.sum(F.when(F.col("_side") == "star", F.col("_n"))).cast("bigint").alias("star_count"),
        )
        .withColumn("difference", F.col("star_count") - F.col("core_count"))
    )


def incomplete_dimensions(products: DataFrame, sales_heads_dim: DataFrame, distributors_dim: DataFrame, godowns_dim: DataFrame) -> DataFrame:
    def failing(df: DataFrame, name: str, id_col: str, cond: Column) -> DataFrame:
        return df.where(cond).select(F.lit(name).alias("check_name"), F.col(id_col).alias("entity_id"))

    return _union(
        [
            failing(
                products,
                "product",
                "product_id",
                F.col("product_id").isNull() | F.col("product_name").isNull() | F.col("sku").isNull(),
            ),
            failing(sales_heads_dim, "sales_head", "sales_head_id", F.col("branch_name").isNull() | F.col("region_name").isNull()),
            failing(
                distributors_dim,
                "distributor",
                "distributor_id",
                F.col("state_name").isNull() | F.col("assigned_sales_head_id").isNull(),
            ),
            failing(
                godowns_dim,
                "godown",
                "godown_id",
                (F.col("is_central") == 0) & (F.col("branch_name").isNull() | F.col("region_name").isNull()),
            ),
        ]
    )


def reconcile_sales(detail: DataFrame, fact: DataFrame) -> DataFrame:
    d = detail.agg(F.count(F.lit(1)).alias("detail_rows"), F.sum("line_total").cast("decimal(38,6)").alias("detail_sales"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("line_total").cast("decimal(24,2)").alias("fact_sales"))
    return with_totals(d, f).select(
        "detail_rows",
        "detail_sales",
        "fact_rows",
        "fact_sales",
        (F.col("fact_sales") - F.col("detail_sales")).cast("decimal(38,6)").alias("sales_difference"),
    )


def sales_flag_distribution(fact: DataFrame) -> DataFrame:
    flags = ["is_cross_base_region_sale", "is_outside_assigned_sales_head"]
    long = fact.select(
        "line_total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("flag_name"), F.col(c).alias("flag_value")) for c in flags])).alias("f"),
    )
    return long.groupBy(F.col("f.flag_name").alias("flag_name"), F.col("f.flag_value").alias("flag_value")).agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("line_total").cast("decimal(24,2)").alias("total_sales")
    )


def assigned_vs_actual(fact: DataFrame, distributors_dim: DataFrame, sales_heads_dim: DataFrame) -> DataFrame:
    """Sales per assigned (owner) name × actual selling name × outside flag; aggregated on
    ids first, then labelled and regrouped by name."""
    per_id = fact.groupBy("distributor_id", "sales_head_id", "is_outside_assigned_sales_head").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("line_total").alias("_sales")
    )
    owners = distributors_dim.select("distributor_id", "assigned_sales_head_name")
    actual = F.broadcast(sales_heads_dim.select("sales_head_id", F.col("sales_head_name").alias("actual_sales_head_name")))
    return (
        per_id.join(owners, "distributor_id")
        .join(actual, "sales_head_id")
        .groupBy("assigned_sales_head_name", "actual_sales_head_name", "is_outside_assigned_sales_head")
        .agg(F.sum("_rows").cast("bigint").alias("sales_rows"), F.sum("_sales").cast("decimal(24,2)").alias("total_sales"))
        .orderBy(F.col("assigned_sales_head_name").asc_nulls_first(), F.col("total_sales").desc(), "actual_sales_head_name")
    )


def reconcile_movements(core_movements: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and quantity per movement type on each side, plus an 'ALL' row."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        per_type = df.groupBy("movement_type").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("quantity").cast("bigint").alias(f"{prefix}_quantity")
        )
        total = df.agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("quantity").cast("bigint").alias(f"{prefix}_quantity")
        ).select(F.lit("ALL").alias("movement_type"), f"{prefix}_rows", f"{prefix}_quantity")
        return per_type.unionByName(total)

    both = side(core_movements, "core").join(side(fact, "fact"), "movement_type", "full")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("core_rows", "core_quantity", "fact_rows", "fact_quantity")}
    return both.withColumns(zero).select(
        "movement_type",
        "core_rows",
        "core_quantity",
        "fact_rows",
        "fact_quantity",
        (F.col("fact_rows") - F.col("core_rows")).alias("row_difference"),
    )


def net_inventory_totals(fact: DataFrame) -> DataFrame:
    """One row of inward, outward and net over the whole fact; all NULL when it is empty."""
    return fact.agg(
        F.sum("inward_quantity").cast("bigint").alias("total_inward_quantity"),
        F.sum("outward_quantity").cast("bigint").alias("total_outward_quantity"),
    ).withColumn("net_movement_quantity", (F.col("total_inward_quantity") - F.col("total_outward_quantity")).cast("bigint"))


def missing_fact_keys(keyed_sales: DataFrame, keyed_movements: DataFrame) -> DataFrame:
    sales_keys = ["order_date_key", "product_key", "distributor_key", "sales_head_key", "geography_key"]
    s = keyed_sales.where(F.greatest(*[F.col(k).isNull() for k in sales_keys])).select(
        F.lit("sales").alias("fact"), F.col("sales_order_item_id").alias("row_id")
    )
    m = keyed_movements.where(F.col("movement_date_key").isNull() | F.col("product_key").isNull()).select(
        F.lit("movement").alias("fact"), F.col("reference_id").alias("row_id")
    )
    return s.unionByName(m)


def reconcile_views_sales(views: dict[str, tuple[DataFrame, str, bool]], fact: DataFrame) -> DataFrame:
    """Per report: its summed sales column beside the fact total, and for a report that
    widens the fact row for row, its row count."""
    total = fact.agg(F.sum("line_total").cast("decimal(24,2)").alias("fact_sales"))
    parts = []
    for name, (df, col, row_for_row) in views.items():
        aggs = [F.sum(col).cast("decimal(24,2)").alias("view_sales")]
        aggs.append((F.count(F.lit(1)) if row_for_row else F.lit(None)).cast("bigint").alias("view_rows"))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("view_name"), "view_sales", "view_rows"))
    return with_totals(_union(parts), total).select(
        "view_name",
        "view_sales",
        "fact_sales",
        (F.col("view_sales") - F.col("fact_sales")).cast("decimal(24,2)").alias("difference"),
        "view_rows",
    )


def reconcile_views_inventory(views: dict[str, tuple[DataFrame, tuple[str, str, str], bool]], fact: DataFrame) -> DataFrame:
    total = fact.agg(
        F.sum("inward_quantity").cast("bigint").alias("fact_inward"),
        F.sum("outward_quantity").cast("bigint").alias("fact_outward"),
    ).withColumn("fact_net", (F.col("fact_inward") - F.col("fact_outward")).cast("bigint"))
    parts = []
    for name, (df, (cin, cout, cnet), row_for_row) in views.items():
        net = F.sum(cnet) if cnet else F.sum(cin) - F.sum(cout)
        parts.append(
            df.agg(
                F.sum(cin).cast("bigint").alias("view_inward"),
                F.sum(cout).cast("bigint").alias("view_outward"),
                net.cast("bigint").alias("view_net"),
                (F.count(F.lit(1)) if row_for_row else F.lit(None)).cast("bigint").alias("view_rows"),
            ).select(F.lit(name).alias("view_name"), "view_inward", "view_outward", "view_net", "view_rows")
        )
    return with_totals(_union(parts), total).select(
        "view_name", "view_inward", "view_outward", "view_net", "fact_inward", "fact_outward", "fact_net", "view_rows"
    )


def star_duplicate_keys(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values (parts joined by '|') seen more than once per check."""
    parts = []
    for name, df, keys in checks:
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        parts.append(
            df.select(key_text.alias("key_value"))
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1)
            .select(F.lit(name).alias("check_name"), "key_value", "duplicate_count")
        )
    return _union(parts)


def control_totals(df: DataFrame) -> DataFrame:
    """Rows, values that aren't NULL and their characters for each column of an all-text table, from one scan."""
    totals = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_count"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("character_count")) for c in df.columns]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*totals).alias("_totals"))
    return counted.select("row_count", F.explode("_totals").alias("_t")).select("_t.column_name", "row_count", "_t.filled_count", "_t.character_count")
