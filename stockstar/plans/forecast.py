"""Demand forecasts from monthly order quantities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = date(2025, 9, 30)
YEARS = 3  # of history behind the seasons
TREND_LIMITS = (0.5, 2.0)  # yearly growth that a forecast carries on


def monthly_demand(lines: DataFrame, orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Quantity ordered per product and month up to ``cutoff``. ``age`` counts months back from it, from 0."""
    dated = orders.where(F.col("order_date") <= F.lit(cutoff)).select("sales_order_id", "order_date")
    age = F.lit(12 * cutoff.year + cutoff.month) - (12 * F.year("order_date") + F.month("order_date"))
    return lines.join(dated, "sales_order_id").groupBy("product_id", age.alias("age")).agg(F.sum("quantity").cast("double").alias("quantity"))


def seasonal_forecast(history: DataFrame, cutoff: date = CUTOFF, horizon: int = 3) -> DataFrame:
    """Quantity that each product of ``history`` will sell in each of the ``horizon`` months after ``cutoff``.

    A product's level is its mean month of the last year. Single products sell too rarely to show a season, so the
    season comes from all products together: what the month of the year had against the mean month over up to three years.
    So does the growth from the year before, which is carried on within limits. Months without lines count as 0. A product
    that sold nothing in the last year is forecast at 0. Returns product_id, year_month and forecast_quantity.
    """
    last_year = F.col("age") < 12
    products = history.groupBy("product_id").agg((F.coalesce(F.sum(F.when(last_year, F.col("quantity"))), F.lit(0.0)) / 12).alias("level"))
    years = F.coalesce(F.floor((F.max("age") + 1) / 12), F.lit(0))
    total = history.groupBy("age").agg(F.sum("quantity").alias("quantity"))
    whole = F.least(years, F.lit(YEARS))
    # At most a few hundred months: one short array serves all products.
    months = total.agg(whole.alias("years"), F.map_from_entries(F.collect_list(F.struct("age", "quantity"))).alias("months"))
    sold = lambda ages: F.aggregate(ages, F.lit(0.0), lambda sum_, age: sum_ + F.coalesce(F.element_at("months", age), F.lit(0.0)))
    year = lambda n: sold(F.sequence(F.lit(12 * n), F.lit(12 * n + 11)))
    growth = F.when((F.col("years") > 1) & (year(1) > 0), F.greatest(F.least(year(0) / year(1), F.lit(TREND_LIMITS[1])), F.lit(TREND_LIMITS[0]))).otherwise(1.0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    factors = months.select("*", growth.alias("growth"), ahead).where(F.lit(horizon > 0))
    # The same month of each whole year before, and all months of these years.
    same = sold(F.transform(F.sequence(F.lit(1), F.greatest("years", F.lit(1)).cast("int")), lambda y: (12 * y - 1 - (F.col("ahead") - 1) % 12).cast("int")))
    every = sold(F.sequence(F.lit(0), (12 * F.greatest("years", F.lit(1)) - 1).cast("int")))
    season = F.when((F.col("years") > 0) & (every > 0), 12 * same / every).otherwise(1.0)
    # The last year lies six months and a half before the first month ahead, on average.
    factors = factors.select("ahead", (season * F.pow("growth", (F.col("ahead") + 5.5) / 12)).alias("factor"))
    month = F.date_format(F.add_months(F.lit(cutoff), F.col("ahead")), "yyyy-MM")
    return products.join(F.broadcast(factors)).select("product_id", month.alias("year_month"), (F.col("level") * F.col("factor")).alias("forecast_quantity"))
