"""The rules that core tables must keep, over rows made up for the test."""

from stockstar.plans.constraints import constraint_counts

SCHEMAS = {
    "orders": "sales_order_id long",
    "lines": "sales_order_id long, discount_percent int, quantity int, product_id long",
    "dispatches": "sales_order_id long",
    "movements": "product_id long, quantity int",
    "products": "product_id long, sku string",
}


def _counts(spark, **rows):
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return constraint_counts(**tables)


def test_violations_of_each_rule(spark):
    counts = _counts(
        spark,
        orders=[(1,), (2,), (2,), (None,)],
        lines=[(1, 5, 1, 1), (1, 101, 0, 9), (3, None, 5, None), (None, 0, None, 1)],
        dispatches=[(2,), (4,), (None,)],
        movements=[(1, 0), (None, 3), (9, None)],
        products=[(1, "A"), (1, "B"), (2, "A")],
    )
    assert dict(map(tuple, counts.collect())) == {
        "line_discount_range": 1,
        "line_quantity_positive": 1,
        "movement_quantity_positive": 1,
        "product_sku_unique": 1,
        "product_id_unique": 1,
        "order_id_unique": 1,
        "line_order_reference": 2,
        "line_product_reference": 2,
        "dispatch_order_reference": 2,
        "movement_product_reference": 2,
    }


def test_empty_tables_break_no_rule(spark):
    counts = _counts(spark).collect()
    assert len(counts) == 10 and {r.violation_count for r in counts} == {0}


def test_growing_tables_are_read_once(spark):
    leaves = _counts(spark, lines=[(1, 5, 1, 1)])._jdf.queryExecution().optimizedPlan().collectLeaves()
    columns = [leaves.apply(i).output().mkString(" ") for i in range(leaves.size())]
    assert sum("discount_percent" in c for c in columns) == 1
    assert sum("quantity" in c for c in columns) == 2
    assert sum(c.startswith("sales_order_id") for c in columns) == 3
