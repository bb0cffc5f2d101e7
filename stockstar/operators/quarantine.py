"""Split a table into accepted rows and rejected rows with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ("source_table", "source_id", "reason")


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is false (or NULL), else NULL."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(checks)):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(name))
    return reason


def rejects(df: DataFrame, source_table: str, id_col: str, reason_col: str = "_reason") -> DataFrame:
    """Quarantine rows: ``source_table``, ``source_id``, ``reason`` for each rejected row."""
    return df.filter(F.col(reason_col).isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        F.col(id_col).cast("bigint").alias("source_id"),
        F.col(reason_col).alias("reason"),
    )


def empty_quarantine(spark) -> DataFrame:
    return spark.createDataFrame([], "source_table string, source_id bigint, reason string")
