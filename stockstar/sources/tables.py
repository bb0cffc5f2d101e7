"""Stored tables: write a result in a chosen mode, lay it out for its access paths, and
publish layers as named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (``append``, ``ignore`` = create if absent, or
    ``overwrite``) and return the stored table read back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    files_per_partition: int | None = None,
) -> DataFrame:
    """Lay a table out for the columns it is filtered and joined on: one directory per
    ``partition_by`` value (pruned by filters and dynamic partition pruning), rows of one
    ``cluster_by`` key range in the same files, sorted by ``sort_by`` within files (tight
    Parquet min/max statistics for pushed-down filters).

    Finding the ranges reads ``df`` once more. Without ``cluster_by`` the rows are only gathered by
    ``partition_by``, a large partition in several files, which spares that second pass."""
    out = df
    if partition_by and not cluster_by:
        out = out.hint("rebalance", *partition_by)
    if cluster_by:
        n = files_per_partition or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        out = out.repartitionByRange(int(n), *partition_by, *cluster_by)
    if sort_by or cluster_by:
        out = out.sortWithinPartitions(*partition_by, *(sort_by or cluster_by))
    return write_table(out, path, "overwrite", partition_by)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_version(spark: SparkSession, log_path: str, version_path: str) -> None:
    """Make the tables under ``version_path`` the published ones by adding a row to the log at
    ``log_path``. Readers see the old version until that single file is in place."""
    row = spark.range(1).select(F.lit(version_path).alias("path"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(log_path)


def published_version(spark: SparkSession, log_path: str) -> str | None:
    """The folder published last, or None when there is none yet."""
    log = read_if_stored(spark, log_path)
    return log.agg(F.max_by("path", "published_at")).first()[0] if log is not None else None


def publish_views(spark: SparkSession, namespaces: Sequence[str], views: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Create the namespaces when absent and create or replace each named view.

    Views built from DataFrames live for the session; store a report with
    ``write_table`` when another engine must read it. Returns one row per view.
    """
    for ns in namespaces:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    rows = []
    for name, (ns, df) in views.items():
        df.createOrReplaceTempView(name)
        rows.append((ns, name))
    return spark.createDataFrame(rows, "namespace string, view_name string")
