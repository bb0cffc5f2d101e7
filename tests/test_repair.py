"""Guarded corrections and the inward rebalance on a small made-up ledger."""

from datetime import date
from decimal import Decimal

from stockstar.plans import repair

LEDGER = "movement_type string, product_id bigint, from_godown_id bigint, to_godown_id bigint, quantity bigint, reference_id bigint, movement_date date"


def _ledger(spark):
    rows = [
        ("INWARD", 1, None, 1, 5_000_000, 10, date(2021, 5, 1)),
        ("INWARD", 1, None, 1, 5_000_000, 10, date(2021, 5, 1)),  # a repeated receipt row
        ("INWARD", 2, None, 1, 700, 11, date(2021, 5, 2)),
        ("OUTWARD", 1, 1, None, 300, 20, date(2021, 6, 1)),
        ("OUTWARD", 2, 1, None, 200, 21, date(2021, 6, 2)),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_corrections_apply_once_and_only_on_old_quantity(spark):
    ledger = _ledger(spark)
    fixes = spark.createDataFrame(
        [(10, 1, "INWARD", 5_000_000, 5000), (11, 2, "INWARD", 999, 1)],
        "reference_id bigint, product_id bigint, movement_type string, old_quantity bigint, new_quantity bigint",
    )
    once = repair.apply_corrections(ledger, fixes)
    twice = repair.apply_corrections(once, fixes)
    got = sorted((r["reference_id"], r["quantity"]) for r in once.collect())
    assert got == [(10, 5000), (10, 5000), (11, 700), (20, 300), (21, 200)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_rebalance_hits_the_target(spark):
    ledger = spark.createDataFrame(
        [("INWARD", 1, None, 1, 100, 10, date(2021, 5, 1)), ("INWARD", 2, None, 1, 50, 11, date(2021, 5, 1)),
         ("OUTWARD", 1, 1, None, 333, 20, date(2021, 6, 1))],
        LEDGER,
    )
    plan = repair.rebalance_plan(ledger, Decimal("1.20")).collect()
    assert [(r["reference_id"], r["old_quantity"], r["new_quantity"], r["target_inward"]) for r in plan] == [(10, 100, 349, 399)]
    after = repair.apply_rebalance(ledger, repair.rebalance_plan(ledger))
    inward = sum(r["quantity"] for r in after.collect() if r["movement_type"] == "INWARD")
    assert inward == 399


def test_backup_keeps_first_copy(spark, tmp_path):
    path = str(tmp_path / "backup")
    first = repair.backup_rows(_ledger(spark).where("reference_id = 10"), path)
    again = repair.backup_rows(_ledger(spark).where("reference_id = 11"), path)
    assert sorted(r["reference_id"] for r in again.collect()) == [10, 10]
    assert first.count() == 2
