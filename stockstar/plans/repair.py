"""Anomaly detection and repeatable repair of the stock ledger.

Repairs never update in place: a corrected ledger is written as a new version and the
movement fact is rebuilt in full from it. A correction applies only where the movement
still carries the old quantity, so running a repair twice changes nothing.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.plans.core import MOVEMENT_COLUMNS, product_attributes

ANOMALY_THRESHOLD = 1_000_000
ANOMALY_AFTER = date(2019, 12, 31)


def inward_anomalies(fact_movements: DataFrame, products: DataFrame, threshold: int = ANOMALY_THRESHOLD, after: date = ANOMALY_AFTER) -> DataFrame:
    """Inward movements strictly above ``threshold`` dated strictly after ``after``,
    largest first, with the product's SKU and the receiving godown."""
    m = fact_movements.withColumn("movement_date", F.to_date(F.col("movement_date_key").cast("string"), "yyyyMMdd"))
    hits = m.where(
        (F.col("movement_type") == "INWARD") & (F.col("quantity") > threshold) & (F.col("movement_date") > F.lit(after))
    )
    return (
        hits.join(F.broadcast(product_attributes(products, "sku")), "product_id")
        .select("reference_id", "product_id", "sku", "movement_date", "to_godown_id", "quantity")
        .orderBy(F.col("quantity").desc(), "reference_id", "product_id")
    )


def suggest_corrections(anomalies: DataFrame, factor: int = 1000) -> DataFrame:
    """Corrections for quantities keyed ``factor`` times too large: the old quantity
    divided by ``factor``, rounded half up."""
    return anomalies.select(
        "reference_id",
        "product_id",
        F.lit("INWARD").alias("movement_type"),
        F.col("quantity").alias("old_quantity"),
        F.greatest(F.round(F.col("quantity") / F.lit(factor)).cast("bigint"), F.lit(1).cast("bigint")).alias("new_quantity"),
    )


def apply_corrections(movements: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace a movement's quantity only where reference id, product, type and the
    current quantity all match a correction; every other row is unchanged.

    The corrections join without a broadcast hint: adaptive execution broadcasts them
    at run time when their measured size is under the session's threshold.
    """
    c = corrections.select(
        "reference_id",
        "product_id",
        "movement_type",
        F.col("old_quantity").alias("quantity"),
        F.col("new_quantity").alias("_new_quantity"),
    ).dropDuplicates(["reference_id", "product_id", "movement_type", "quantity"])
    fixed = movements.join(c, ["reference_id", "product_id", "movement_type", "quantity"], "left")
    return fixed.withColumn("quantity", F.coalesce(F.col("_new_quantity"), F.col("quantity")).cast("bigint")).drop(
        "_new_quantity"
    ).select(*movements.columns)


def rebalance_plan(movements: DataFrame, factor: Decimal = Decimal("1.20")) -> DataFrame:
    """The one-row adjustment that makes total inward equal floor(factor × total outward).

    The whole difference goes onto the inward row with the lowest reference id. When
    the new quantity would not stay above 0 the plan has no row.
    """
    totals = movements.agg(
        F.sum(F.when(F.col("movement_type") == "OUTWARD", F.col("quantity")).otherwise(F.lit(0))).alias("_out"),
        F.sum(F.when(F.col("movement_type") == "INWARD", F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("current_inward"),
        F.min_by(F.struct("reference_id", "quantity"), F.when(F.col("movement_type") == "INWARD", F.col("reference_id"))).alias("_first"),
    )
    target = F.floor(F.col("_out").cast("decimal(38,0)") * F.lit(factor)).cast("bigint")
    plan = totals.select(
        F.col("_first.reference_id").alias("reference_id"),
        F.col("_first.quantity").alias("old_quantity"),
        (F.col("_first.quantity") + target - F.col("current_inward")).cast("bigint").alias("new_quantity"),
        "current_inward",
        target.alias("target_inward"),
    )
    return plan.where(F.col("reference_id").isNotNull() & (F.col("new_quantity") > 0))


def apply_rebalance(movements: DataFrame, plan: DataFrame) -> DataFrame:
    """The ledger with the planned inward row changed (a new version, never in place)."""
    c = plan.select(
        "reference_id",
        F.lit("INWARD").alias("movement_type"),
        F.col("old_quantity").alias("quantity"),
        F.col("new_quantity").alias("_new_quantity"),
    )
    fixed = movements.join(F.broadcast(c), ["reference_id", "movement_type", "quantity"], "left")
    return fixed.withColumn("quantity", F.coalesce(F.col("_new_quantity"), F.col("quantity")).cast("bigint")).drop(
        "_new_quantity"
    ).select(*movements.columns)


def ledger_columns(df: DataFrame) -> DataFrame:
    return df.select(*MOVEMENT_COLUMNS)


def backup_rows(df: DataFrame, path: str) -> DataFrame:
    """Copy ``df`` to ``path`` only if nothing is stored there yet, then read the stored
    copy back. A rerun therefore keeps the values as they were before the first repair."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebuild_inventory_fact(ledger: DataFrame, star, products: DataFrame, out_dir: str) -> DataFrame:
    """Replace the movement fact under ``out_dir`` with one rebuilt in full from
    ``ledger``, then store the two rechecks beside it: the flow totals and the inward
    anomalies left. Returns the stored fact."""
    from stockstar.plans import quality
    from stockstar.plans.star import fact_inventory_movement, movement_fact_rows

    rebuilt = fact_inventory_movement(
        movement_fact_rows(ledger, products, star.calendar_start, star.calendar_end), star.dim_date, star.dim_product, star.dim_godown
    )
    fact_path = f"{out_dir}/fact_inventory_movement"
    rebuilt.write.mode("overwrite").parquet(fact_path)
    fact = ledger.sparkSession.read.parquet(fact_path)
    quality.net_inventory_totals(fact).write.mode("overwrite").parquet(f"{out_dir}/recheck_totals")
    inward_anomalies(fact, products).write.mode("overwrite").parquet(f"{out_dir}/recheck_anomalies")
    return fact
