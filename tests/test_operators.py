"""Generic operators checked against brute force on small rows with repeats and ties."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stockstar.operators.keys import assign_keys
from stockstar.operators.ranking import rank_desc
from stockstar.operators.versions import latest_version


def test_latest_version_keeps_latest_row_per_id(spark):
    t0 = datetime(2024, 1, 1)
    rows = [
        (1, "a", t0),
        (1, "b", t0 + timedelta(hours=1)),
        (1, "b", t0 + timedelta(hours=1)),  # an exact repeat
        (2, "c", t0),
        (3, None, t0 + timedelta(days=2)),
        (3, "d", t0 + timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, v string, loaded_at timestamp_ntz")
    got = sorted(tuple(r) for r in latest_version(df, ["id"]).collect())
    assert got == [(1, "b", t0 + timedelta(hours=1)), (2, "c", t0), (3, None, t0 + timedelta(days=2))]


def test_assign_keys_in_blocks_matches_sorted_positions(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 100_000), 3000)
    df = spark.createDataFrame([(i, rnd.choice(["x", "y"])) for i in ids], "ref bigint, kind string").repartition(7)
    keyed = assign_keys(df, "k", ["kind", "ref"], block=F.when(F.col("kind") == "x", 0).otherwise(1) * F.lit(10**6) + F.floor(F.col("ref") / 1000))
    got = {(r["kind"], r["ref"]): r["k"] for r in keyed.collect()}
    want = {key: pos + 1 for pos, key in enumerate(sorted(got))}
    assert got == want


def test_rank_desc_is_competition_rank_with_ties(spark):
    rows = [("m1", "a", 10), ("m1", "b", 10), ("m1", "c", 5), ("m1", "d", None), ("m2", "e", 1)]
    df = spark.createDataFrame(rows, "m string, p string, s int")
    got = {r["p"]: r["r"] for r in df.select("p", rank_desc(["m"], "s").alias("r")).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 1}
