"""The demand forecast against months that it hasn't seen, and on made-up histories."""

import os
from datetime import date

import pytest

from stockstar import jobs
from stockstar.plans.forecast import seasonal_forecast


@pytest.mark.parametrize("cutoff", [date(2025, 9, 30), date(2025, 3, 31), date(2024, 6, 30)])
def test_it_beats_the_month_a_year_before(spark, data_root, tmp_path, cutoff):
    from stockstar.plans import forecast

    folder = os.path.join(data_root, "sf0.01")
    got = {(r.product_id, r.year_month): r.forecast_quantity for r in jobs.demand_forecast(spark, folder, cutoff, out_dir=str(tmp_path)).collect()}
    core = jobs._wh(spark, folder).core
    sold = {}
    for r in forecast.monthly_demand(core.lines, core.orders_untotalled, date(2025, 12, 31)).collect():
        month = 2025 * 12 + 11 - r.age
        sold[r.product_id, f"{month // 12}-{month % 12 + 1:02}"] = r.quantity
    year_before = lambda month: f"{int(month[:4]) - 1}{month[4:]}"
    errors = sum(abs(q - sold.get(key, 0)) for key, q in got.items())
    naive = sum(abs(sold.get((p, year_before(m)), 0) - sold.get((p, m), 0)) for p, m in got)
    total = sum(sold.get(key, 0) for key in got)
    assert len({m for _, m in got}) == 3 and min(got.values()) >= 0
    assert errors <= naive and 0.5 * total <= sum(got.values()) <= 2 * total


def test_made_up_histories(spark):
    # Product 1 sells 20 in December and 10 in every other month; product 2 sold once, two years ago.
    rows = [(1, age, 20.0 if age % 12 == 9 else 10.0) for age in range(36)] + [(2, 24, 7.0)]
    history = spark.createDataFrame(rows, "product_id long, age int, quantity double")
    got = {(r.product_id, r.year_month): r.forecast_quantity for r in seasonal_forecast(history, date(2025, 9, 30)).collect()}
    assert {k for k in got} == {(p, m) for p in (1, 2) for m in ("2025-10", "2025-11", "2025-12")}
    assert got[1, "2025-10"] == pytest.approx(10, rel=0.1) and got[1, "2025-12"] == pytest.approx(20, rel=0.1) and got[2, "2025-10"] == 0
    single = spark.createDataFrame([(1, 0, 5.0)], history.schema)
    assert all(0 <= r.forecast_quantity < 100 for r in seasonal_forecast(single, date(2025, 9, 30)).collect())
    assert seasonal_forecast(history.limit(0), date(2025, 9, 30)).count() == 0
