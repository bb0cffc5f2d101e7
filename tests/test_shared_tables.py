"""Jobs that build several tables reduce and link the deliveries once and read the stored rows from then on."""

import os

from stockstar import jobs


def _delivered(df):
    """Whether ``df`` still reads delivered orders or lines."""
    return any("sales_order" in f and "_raw.parquet" in f for f in df.inputFiles())


def test_preview_reads_stored_facts(spark, small_dir, tmp_path):
    assert not _delivered(jobs.report_preview(spark, small_dir, out_dir=str(tmp_path)))


def test_inventory_check_reads_a_stored_fact(spark, small_dir, tmp_path):
    totals = jobs.reconcile_inventory_views(spark, small_dir, str(tmp_path))
    read = {f.split("/")[-2] for f in totals.inputFiles() if "_raw.parquet" not in f}
    assert not _delivered(totals) and "fact_inventory_movement" in read
    assert all((r.view_inward, r.view_outward, r.view_net) == (r.fact_inward, r.fact_outward, r.fact_net) for r in totals.collect())


def test_sales_check_reads_a_stored_fact(spark, small_dir, tmp_path):
    totals = jobs.reconcile_sales_views(spark, small_dir, str(tmp_path))
    assert not _delivered(totals) and "fact_sales" in {f.split("/")[-2] for f in totals.inputFiles()}
    assert {r.difference for r in totals.collect()} == {0}


def test_affinity_reads_stored_baskets(spark, small_dir, tmp_path):
    assert not _delivered(jobs.product_affinity(spark, small_dir, out_dir=str(tmp_path)))
