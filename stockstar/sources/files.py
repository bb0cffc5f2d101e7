"""Delimited files: read and write CSV, and convert staged tables to TSV load files.

Spark's CSV defaults change data (they trim spaces, quote empty strings, escape quotes
with a backslash), so every writer here sets the options that keep values as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockstar.sources.staging import OTHER_SCHEMAS, RAW_SCHEMAS

TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """A CSV with a header; types are inferred when no schema is given."""
    r = spark.read.options(header="true", escape='"', sep=sep)
    return r.schema(schema).csv(path) if schema is not None else r.option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with header, values unchanged, LF line ends."""
    df.write.mode("overwrite").options(**TEXT_OPTIONS, sep=sep, lineSep="\n", encoding="UTF-8").csv(path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; missing values stay NULL (written as empty fields)."""
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def write_tsv(df: DataFrame, path: str) -> None:
    """UTF-8, tab-separated, LF-ended text with a header and empty fields for NULLs."""
    write_csv(as_text(df), path, sep="\t")


def read_staging_tsv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a TSV by column position into the all-text form of a raw table, skipping the
    header row. Values keep spaces, tabs, line breaks, quotes and backslashes."""
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in (RAW_SCHEMAS | OTHER_SCHEMAS)[table].fields])
    return spark.read.schema(schema).options(**TEXT_OPTIONS, sep="\t", multiLine="true").csv(path)
