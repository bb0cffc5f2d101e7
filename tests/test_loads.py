"""Loads store their tables beside what they return."""

from stockstar import jobs


def test_product_master_is_numbered_from_one(spark, small_dir, tmp_path):
    categories = jobs.product_seed_master(spark, small_dir, str(tmp_path))
    master = spark.read.parquet(f"{tmp_path}/product_master").orderBy("master_product_id").collect()
    assert [r["master_product_id"] for r in master] == list(range(1, len(master) + 1))
    assert [r["product_id"] for r in master] == sorted(r["product_id"] for r in master)
    assert {r["category_id"] for r in master} == {r["category_id"] for r in categories.collect()}


def test_order_load_accounts_for_every_line(spark, small_dir, tmp_path):
    lines = jobs.order_load(spark, small_dir, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/quarantine/sales_order_items_raw")
    delivered = spark.read.parquet(f"{small_dir}/sales_order_items_raw.parquet").select("sales_order_item_id").distinct()
    assert lines.count() + rejected.count() == delivered.count()
    assert rejected.where("reason IS NULL").isEmpty()
    totals = spark.read.parquet(f"{tmp_path}/core/sales_order").where("total_amount IS NOT NULL")
    assert totals.count() == lines.select("sales_order_id").distinct().count()
