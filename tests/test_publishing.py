"""Refreshes publish a whole version or leave the old one; merged deliveries are not merged again."""

import pytest
from pyspark.sql import functions as F

from stockstar import jobs
from stockstar.plans import quality
from stockstar.sources.staging import RAW_SCHEMAS


@pytest.fixture
def delivery(spark, small_dir, tmp_path):
    """The small delivery, with every discount above 100 set to the given one."""

    def deliver(name, discount):
        for table in RAW_SCHEMAS:
            df = spark.read.parquet(f"{small_dir}/{table}.parquet")
            if table == "sales_order_items_raw":
                wrong = ~F.coalesce(F.col("discount_percent").try_cast("double").between(0, 100), F.lit(True))
                df = df.withColumn("discount_percent", F.when(wrong, F.lit(discount)).otherwise(F.col("discount_percent")))
            df.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return deliver


def test_missing_fact_keys_finds_a_planted_row(spark):
    sales = spark.sql(
        "SELECT * FROM VALUES (1L, 20240101, 1L, 1L, 1L, 1L), (2L, 20240101, 1L, NULL, 1L, 1L)"
        " AS t(sales_order_item_id, order_date_key, product_key, distributor_key, sales_head_key, geography_key)"
    )
    moves = spark.sql("SELECT * FROM VALUES (7L, 20240101, NULL), (8L, 20240101, 1L) AS t(reference_id, movement_date_key, product_key)")
    assert {tuple(r) for r in quality.missing_fact_keys(sales, moves).collect()} == {("sales", 2), ("movement", 7)}


def _orders(spark, *rows):
    values = ", ".join(f"({i}, 'O{i}', '2024-01-01', 1L, 1L, 1L, '{status}', TIMESTAMP_NTZ '{at}')" for i, status, at in rows)
    names = "sales_order_id, order_number, order_date, distributor_id, sales_head_id, sales_branch_id, order_status, loaded_at"
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})").withColumn("sales_order_id", F.col("sales_order_id").cast("bigint"))


def test_incremental_orders_equal_the_full_load(spark, small_dir, tmp_path):
    merged = jobs.incremental_order_upsert(spark, small_dir, str(tmp_path))
    loaded = jobs._wh(spark, small_dir).core.orders_untotalled.select(*merged.columns)
    assert merged.exceptAll(loaded).isEmpty() and loaded.exceptAll(merged).isEmpty()
