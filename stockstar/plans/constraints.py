"""Key, reference and check rules of the core schema, counted before core is written.

Parquet tables enforce no constraints, so the violations of each rule are counted and the
write is refused when any count is above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised when the gate finds violations; carries the per-check counts."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        bad = {k: v for k, v in counts.items() if v}
        super().__init__(f"core constraints violated: {bad}")


def _extra_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows beyond the first for each repeated key."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(name))


def _order_rules(orders: DataFrame, lines: DataFrame, dispatches: DataFrame, known: DataFrame) -> DataFrame:
    """One row with a count for each rule on orders, lines and dispatches. The rows of all three are counted per order id, so
    each table is read once and no rows are joined to find those without an order."""
    line_rules = {
        "line_discount_range": ~F.col("discount_percent").between(0, 100),
        "line_quantity_positive": F.col("quantity") <= 0,
        "line_product_reference": F.col("_known").isNull(),
    }
    lines = lines.join(known, "product_id", "left").select("sales_order_id", F.lit(1).alias("_line"), *[c.alias(n) for n, c in line_rules.items()])
    rows = orders.select("sales_order_id", F.lit(1).alias("_order"))
    for more in (lines, dispatches.select("sales_order_id", F.lit(1).alias("_dispatch"))):
        rows = rows.unionByName(more, allowMissingColumns=True)
    counts = [F.count(c).alias(c) for c in ("_order", "_line", "_dispatch")]
    per_order = rows.groupBy("sales_order_id").agg(*counts, *[F.count_if(n).alias(n) for n in line_rules])
    # A missing order id refers to no order, even if an order lacks its id too.
    no_order = F.col("sales_order_id").isNull() | (F.col("_order") == 0)
    totals = {
        "order_id_unique": F.greatest(F.col("_order") - 1, F.lit(0)),
        "line_order_reference": F.when(no_order, F.col("_line")),
        "dispatch_order_reference": F.when(no_order, F.col("_dispatch")),
        **{n: F.col(n) for n in line_rules},
    }
    return per_order.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in totals.items()])


def constraint_counts(orders: DataFrame, lines: DataFrame, dispatches: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """One row per rule with its violation count, zeros included."""
    known = F.broadcast(products.select("product_id", F.lit(True).alias("_known")).distinct())
    parts = [
        _order_rules(orders, lines, dispatches, known),
        movements.join(known, "product_id", "left").agg(
            F.count_if(F.col("quantity") <= 0).alias("movement_quantity_positive"),
            F.count_if(F.col("_known").isNull()).alias("movement_product_reference"),
        ),
        _extra_rows(products, "sku", "product_sku_unique"),
        _extra_rows(products, "product_id", "product_id_unique"),
    ]
    named = [p.unpivot([], p.columns, "check_name", "violation_count") for p in parts]
    out = named[0]
    for n in named[1:]:
        out = out.unionByName(n)
    return out


def enforce(counts: DataFrame) -> dict[str, int]:
    """Collect the (ten-row) counts and raise ``ConstraintViolation`` when any is above 0."""
    got = {r["check_name"]: int(r["violation_count"]) for r in counts.collect()}
    if any(got.values()):
        raise ConstraintViolation(got)
    return got
