"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockstar.session import run_folder

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. Python's bytes.split() cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back. This
    cuts the lineage and survives the loss of an executor; large results stay compressed."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's 0-based place in ``order``. Rows are sorted in ranges; only the ranges'
    sizes, one number for each shuffle partition, meet in one place."""
    keys = [f"_key{i}" for i in range(len(order))]
    ranged = df.withColumns(dict(zip(keys, order))).repartitionByRange(*[F.col(k).asc_nulls_last() for k in keys])
    ranged = ranged.sortWithinPartitions(*[F.col(k).asc_nulls_last() for k in keys]).drop(*keys)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + within).drop("_range", "_row", "_before")
