"""Resolve re-delivered rows to the current version of each id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str | None = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Exact repeats collapse to one row. Ties on ``order_col`` between rows that differ
    are broken by the remaining columns, so the result does not depend on partitioning.
    Implemented as ``max(struct(order_col, ...))`` so that the aggregation combines on
    the map side before the shuffle; a hot id never gathers its rows in one task.
    """
    keys = list(keys)
    lead = [order_col] if order_col else []
    rest = [c for c in df.columns if c not in keys and c not in lead]
    packed = F.struct(*[F.col(c) for c in [*lead, *rest]])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*lead, *rest]])
        .select(*df.columns)
    )


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose repeated keys are delivered copies.

    Deterministic even if the copies differ: the greatest row wins.
    """
    return latest_version(df, keys, order_col=None)
