"""Publishing a core from any delivery, and text files that keep every value."""

import os

import pytest

from stockstar import jobs
from stockstar.plans.valid_core import judge_products
from stockstar.sources.files import read_staging_tsv, write_tsv
from stockstar.sources.staging import OTHER_SCHEMAS


def _counts(df, *columns):
    return {r["table_name"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_one_product_for_each_sku_and_id(spark):
    rows = [(1, "A", "x"), (2, "A", "x"), (1, "B", "x"), (3, "C", "x"), (3, "C", "y"), (4, "B", "x"), (5, "D", None)]
    judged = {(r.product_id, r.sku, r.name): r._reason for r in judge_products(spark.createDataFrame(rows, "product_id int, sku string, name string")).collect()}
    assert judged == {
        (1, "A", "x"): None, (2, "A", "x"): "repeated_sku", (1, "B", "x"): "repeated_product_id", (4, "B", "x"): "repeated_sku",
        (3, "C", "x"): None, (3, "C", "y"): "repeated_sku", (5, "D", None): None,
    }


def test_text_files_keep_every_value(spark, tmp_path):
    values = [" pad ", "a\tb", "a\nb", "a\r\nb", "\r", 'q"q', '"', '"x"', "back\\slash", "\\", '\\"', "\\N", "日本 é", "#c", "NA", "  ", "\t", "\n", "\x00", " "]
    names = [f.name for f in OTHER_SCHEMAS["payments_raw"].fields]
    rows = [tuple([str(i)] + [v] * (len(names) - 1)) for i, v in enumerate(values)] + [tuple(["x"] + [None] * (len(names) - 1)), tuple(["y"] + [""] * (len(names) - 1))]
    write_tsv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), f"{tmp_path}/t")
    got = {r[0]: tuple(r) for r in read_staging_tsv(spark, f"{tmp_path}/t", "payments_raw").collect()}
    assert got == {r[0]: tuple(v or None for v in r) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_control_totals(spark, data_root, tmp_path, folder):
    import duckdb

    folder = os.path.join(data_root, folder)
    totals = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.staging_tsv_load(spark, folder, str(tmp_path)).collect()}
    assert len({t for t, _ in totals}) == 15
    for table, column in totals:
        want = duckdb.sql(f"SELECT count(*), count(nullif({column}::VARCHAR, '')), coalesce(sum(length({column}::VARCHAR)), 0)::BIGINT FROM '{folder}/{table}.parquet'").fetchall()[0]
        assert totals[table, column] == want
