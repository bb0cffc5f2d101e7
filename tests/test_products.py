"""Lookups keep one product per SKU and one description per product id."""

from stockstar.plans.core import product_attributes, product_of_sku


def test_lookups_never_multiply_rows(spark):
    rows = [(1, "A", "Lamp 1", "Lamps"), (1, "B", "Lamp 1", "Lamps"), (2, "A", "Lamp 2", "Lamps"), (3, "C", "Fan", "Fans")]
    products = spark.createDataFrame(rows, "product_id long, sku string, product_name string, category_name string")
    assert sorted(map(tuple, product_of_sku(products).collect())) == [("A", 1), ("B", 1), ("C", 3)]
    got = product_attributes(products, "sku", "category_name").collect()
    assert sorted(map(tuple, got)) == [(1, "A", "Lamps"), (2, "A", "Lamps"), (3, "C", "Fans")]


def test_repair_without_corrections_changes_nothing(spark, small_dir):
    from stockstar import jobs

    repaired, loaded = jobs.inventory_anomaly_repair(spark, small_dir), jobs.movement_load(spark, small_dir)
    columns = sorted(loaded.columns)
    assert sorted(map(repr, repaired.select(columns).collect())) == sorted(map(repr, loaded.select(columns).collect()))
