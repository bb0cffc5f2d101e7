"""Dense sequential surrogate keys that follow an explicit order.

A global ``row_number()`` without a partition runs in one task, and
``monotonically_increasing_id`` depends on physical partitioning. Here the caller names a
*block* expression that is non-decreasing in the order (for example an id divided by a
block size). Rows are numbered within each block by a window partitioned on the block,
and each block is shifted by the number of rows in all earlier blocks. The offsets come
from a per-block count, joined on the block, by which the numbered rows are partitioned already.
The keys are therefore the row's position in the total order, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    block: Column | None = None,
    start: int = 1,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + the row's 0-based position in ``order_by`` order.

    ``order_by`` must be a total order (ties broken by unique columns) for the keys to
    be repeatable. ``block`` must be non-decreasing along ``order_by``; leave it None
    for tables of bounded size (one block).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if block is None:
        # A bounded table: one ordered window numbers it directly.
        return df.withColumn(key_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)).cast("bigint"))
    with_block = df.withColumn("_key_block", block)
    counts = with_block.groupBy("_key_block").agg(F.count(F.lit(1)).alias("_block_rows"))
    offsets = counts.select(
        "_key_block",
        (
            F.coalesce(
                F.sum("_block_rows").over(
                    Window.orderBy("_key_block").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + F.lit(start - 1)
        ).alias("_block_offset"),
    )
    numbered = with_block.withColumn(
        "_row_in_block", F.row_number().over(Window.partitionBy("_key_block").orderBy(*order))
    )
    return (
        numbered.join(offsets, "_key_block")
        .withColumn(key_col, (F.col("_block_offset") + F.col("_row_in_block")).cast("bigint"))
        .drop("_key_block", "_block_offset", "_row_in_block")
    )
