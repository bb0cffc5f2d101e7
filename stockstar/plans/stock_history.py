"""Stock over time: monthly balances, and the receipts that today's stock consists of."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["product_id", "godown_id"]


def _flows(movements: DataFrame) -> DataFrame:
    """Inward and outward movements at the godown where they count."""
    inward = F.col("movement_type") == "INWARD"
    return movements.where(F.col("movement_type").isin("INWARD", "OUTWARD")).select(
        "product_id",
        F.when(inward, F.col("to_godown_id")).otherwise(F.col("from_godown_id")).alias("godown_id"),
        "movement_date",
        F.when(inward, F.col("quantity")).otherwise(0).alias("inward"),
        F.when(inward, 0).otherwise(F.col("quantity")).alias("outward"),
    )


def monthly_closing_stock(movements: DataFrame) -> DataFrame:
    """Opening and closing stock per product, godown and month, from the first month with a
    movement there to the last month with any movement. Movements are summed by month before
    anything is ordered, so a busy godown adds no more rows than there are months."""
    month = F.trunc("movement_date", "month").alias("month")
    moved = _flows(movements).groupBy(*PLACE, month).agg(F.sum("inward").alias("inward_quantity"), F.sum("outward").alias("outward_quantity"))
    last = F.broadcast(movements.where(F.col("movement_type").isin("INWARD", "OUTWARD")).agg(F.trunc(F.max("movement_date"), "month").alias("last")))
    following = F.lead("month").over(Window.partitionBy(*PLACE).orderBy("month"))
    spans = moved.join(last).withColumn("until", F.coalesce(F.add_months(following, -1), "last"))
    so_far = Window.partitionBy(*PLACE).orderBy("month")
    spans = spans.withColumn("closing", F.sum(F.col("inward_quantity") - F.col("outward_quantity")).over(so_far))
    months = spans.withColumn("in_month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    only_then = lambda c: F.when(F.col("in_month") == F.col("month"), F.col(c)).otherwise(0).cast("bigint").alias(c)
    out = months.select(*PLACE, F.date_format("in_month", "yyyy-MM").alias("year_month"), only_then("inward_quantity"), only_then("outward_quantity"), F.col("closing").cast("bigint").alias("closing_stock"))
    opening = (F.col("closing_stock") - F.col("inward_quantity") + F.col("outward_quantity")).alias("opening_stock")
    return out.select(*PLACE, "year_month", opening, "inward_quantity", "outward_quantity", "closing_stock")


def stock_ageing(movements: DataFrame, as_of: date) -> DataFrame:
    """The receipts that the stock on hand still consists of when the oldest leave first.

    Counted from the newest receipt back, a receipt remains as far as newer ones don't cover the
    stock. Newer days count by their sums and only receipts of one day are ordered among
    themselves, so a godown that receives most goods is spread over its days.
    """
    flows = _flows(movements)
    stock = flows.groupBy(*PLACE).agg(F.sum(F.col("inward") - F.col("outward")).alias("stock")).where("stock > 0")
    newer_days = Window.partitionBy(*PLACE).orderBy(F.desc("movement_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = flows.where("inward > 0").groupBy(*PLACE, "movement_date").agg(F.sum("inward").alias("received"))
    days = days.withColumn("newer", F.coalesce(F.sum("received").over(newer_days), F.lit(0))).join(stock, PLACE)
    days = days.where("newer < stock").select(*PLACE, "movement_date", (F.col("stock") - F.col("newer")).alias("needed"))
    receipts = movements.where("movement_type = 'INWARD'").select("product_id", F.col("to_godown_id").alias("godown_id"), "movement_date", "reference_id", "quantity")
    newer = Window.partitionBy(*PLACE, "movement_date").orderBy(F.desc("reference_id")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("needed") - F.coalesce(F.sum("quantity").over(newer), F.lit(0))
    out = receipts.join(days, [*PLACE, "movement_date"]).withColumn("remaining_quantity", F.least("quantity", left).cast("bigint"))
    return out.where("remaining_quantity > 0").select(
        *PLACE, "reference_id", F.col("movement_date").alias("received_date"), F.col("quantity").alias("received_quantity"),
        "remaining_quantity", F.date_diff(F.lit(as_of), F.col("movement_date")).alias("age_days"),
    )
