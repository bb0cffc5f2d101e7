"""Named jobs over a folder of raw deliveries.

Each function takes a Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame. Jobs that
write (refreshes, repairs, streams) take an optional output folder; without one they use
a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstar.plans import analyses, credit, forecast, loads, operational, reports, stock_history, versions
from stockstar.plans.core import MOVEMENT_COLUMNS, product_of_sku
from stockstar.plans.star import DISTRIBUTOR_DIM_COLUMNS, GODOWN_DIM_COLUMNS, MOVEMENT_FACT_COLUMNS, SALES_FACT_COLUMNS
from stockstar.sources.tables import write_table
from stockstar.warehouse import Warehouse

log = logging.getLogger(__name__)

_HANDLES: dict[tuple[str, str], tuple[int, Warehouse]] = {}


def _delivered(spark: SparkSession, base_dir: str) -> int:
    """When a table of ``base_dir`` last changed, as far as its file system tells."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/*_raw.parquet")
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return max([f.getModificationTime() for f in found or []], default=0)


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    """One warehouse handle per application and folder: jobs over the same deliveries share
    the built plans and the kept tables. New deliveries get a new handle."""
    key, delivered = (spark.sparkContext.applicationId, base_dir.rstrip("/")), _delivered(spark, base_dir)
    if key in _HANDLES and _HANDLES[key][0] != delivered:
        release(spark, base_dir)
        spark.catalog.refreshByPath(base_dir)
    if key not in _HANDLES:
        _HANDLES[key] = (delivered, Warehouse(spark, base_dir))
    return _HANDLES[key][1]


def release(spark: SparkSession, base_dir: str | None = None) -> None:
    """Forget the handles (and kept tables) of ``base_dir``, or of every folder."""
    for key in list(_HANDLES):
        if key[0] == spark.sparkContext.applicationId and (base_dir is None or key[1] == base_dir.rstrip("/")):
            _, wh = _HANDLES.pop(key)
            wh.star.release()
            wh.core.release()


# ---------------------------------------------------------------- core loads


# Each load stores its core table and its rejected rows as a new version under ``out_dir`` and
# returns the stored rows.


def org_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Core branches (with their region text and active flag) from the staged organisation files."""
    stored = loads.organisation(_wh(spark, base_dir).core, _out(spark, out_dir, "organisation"))
    return stored.select("branch_id", "branch_name", "region_name", "is_active")


def product_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Core products with known categories and built product names."""
    stored = loads.products(_wh(spark, base_dir).core, _out(spark, out_dir, "products"))
    return stored.select("product_id", "sku", "category_name", "product_name", "unit_of_measure", "is_active")


def distributor_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current distributors with region, credit limit, tier and owner."""
    stored = loads.distributors(_wh(spark, base_dir).core, _out(spark, out_dir, "distributors"))
    return stored.select(
        "distributor_id", "distributor_name", "region_name", "credit_limit", "activity_tier", "city", "state_name", "sales_head_id", "is_active"
    )


def distributor_assignments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One open, active sales-head assignment per staged distributor, matched by name."""
    stored = write_table(_wh(spark, base_dir).core.assignments, f"{_out(spark, out_dir, 'assignments')}/core/sales_head_assignment")
    return stored.select("distributor_id", "sales_head_id", "assigned_from", "assigned_to", "is_active")


def order_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, linked core order lines with exact unrounded line totals."""
    return loads.orders(_wh(spark, base_dir).core, _out(spark, out_dir, "orders"))


def refresh_order_totals(spark: SparkSession, base_dir: str, previous: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the core orders with refreshed totals; returns the totals. A total is the rounded sum of the
    order's lines. An order without lines keeps its total in ``previous`` (sales_order_id, total_amount), else it has none."""
    from stockstar.plans import core as plans

    core = _wh(spark, base_dir).core
    orders = plans.refresh_order_totals(core.orders_untotalled, core.lines, previous).select(*plans.ORDER_COLUMNS, "total_amount")
    return write_table(orders, f"{_out(spark, out_dir, 'totals')}/core/sales_order").select("sales_order_id", "total_amount")


def dispatch_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Core dispatches with a valid date, a core order and a known godown."""
    return loads.dispatches(_wh(spark, base_dir).core, _out(spark, out_dir, "dispatches"))


def movement_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The core stock ledger: outward rows from dispatches and lines, then inward receipts."""
    return loads.movements(_wh(spark, base_dir).core, _out(spark, out_dir, "movements"))


def price_history_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Core price periods whose SKU is known and whose dates and price parse."""
    return loads.price_history(_wh(spark, base_dir).core, _out(spark, out_dir, "price-history"))


def scheme_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loaded turnover schemes, each with the five standard slabs."""
    schemes, slabs = loads.schemes(_wh(spark, base_dir).core, _out(spark, out_dir, "schemes"))
    return schemes.join(slabs, "scheme_id").select(
        "scheme_id",
        "scheme_name",
        "start_date",
        "end_date",
        "is_active",
        "slab_name",
        "min_turnover",
        "max_turnover",
        "benefit_type",
        "benefit_value",
    )


def scheme_slabs_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The turnover slabs delivered for each scheme, with strictly parsed bounds and benefits."""
    return loads.delivered_slabs(_wh(spark, base_dir).core, _out(spark, out_dir, "slabs"))


def price_list_headers_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered price-list headers with a valid date, under their delivered ids."""
    return loads.price_list_headers(_wh(spark, base_dir).core, _out(spark, out_dir, "price-lists"))


# ---------------------------------------------------------------- operational views


def sales_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per core order line."""
    return operational.sales_detail(_wh(spark, base_dir).core)


def inventory_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock per product and godown; negative balances kept."""
    wh = _wh(spark, base_dir)
    return operational.inventory_status(wh.core, wh.star.dim_godown)


def distributor_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly orders, turnover and rank per distributor and selling head, cancelled excluded."""
    return operational.distributor_performance(_wh(spark, base_dir).core)


def cross_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and turnover where the selling region differs from the distributor's region."""
    return operational.cross_region_sales(_wh(spark, base_dir).core)


def distributor_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, paid and outstanding amount per distributor name, straight from the deliveries."""
    core = _wh(spark, base_dir).core
    return operational.distributor_receivables(core.distributors, core.orders, core.payments)


def distributor_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivered payments into core and return the receivables they leave, per
    distributor name."""
    core = _wh(spark, base_dir).core
    stored = loads.payments(core, _out(spark, out_dir, "payments"))
    return operational.distributor_receivables(core.distributors, core.orders, stored)


def receivables_ageing(spark: SparkSession, base_dir: str, as_of: date = credit.AS_OF) -> DataFrame:
    """What each distributor owes by age of the order, and whether it exceeds the credit limit."""
    core = _wh(spark, base_dir).core
    return credit.receivables_ageing(core.distributors, core.orders, core.payments, as_of)


def unpaid_order_reminders(spark: SparkSession, base_dir: str, as_of: date = credit.AS_OF, credit_days: int = 30) -> DataFrame:
    """Orders still unpaid after the credit period, per sales head."""
    core = _wh(spark, base_dir).core
    return credit.unpaid_orders(core.orders, core.payments, core.distributors, core.sales_heads, as_of, credit_days)


def order_lifecycle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored fact that follows every order through dispatch to full payment."""
    core = _wh(spark, base_dir).core
    return write_table(credit.order_lifecycle(core.orders, core.dispatches, core.payments), f"{_out(spark, out_dir, 'lifecycle')}/fact_order_lifecycle")


def demand_forecast(spark: SparkSession, base_dir: str, cutoff: date = forecast.CUTOFF, horizon: int = 3, out_dir: str | None = None) -> DataFrame:
    """Quantity that each product will sell in the months after ``cutoff``. The monthly history is stored."""
    core = _wh(spark, base_dir).core
    history = write_table(forecast.monthly_demand(core.lines, core.orders_untotalled, cutoff), f"{_out(spark, out_dir, 'forecast')}/monthly_demand")
    return forecast.seasonal_forecast(history, cutoff, horizon)


def scheme_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover, slab reached and cashback of every distributor in every turnover scheme."""
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    return credit.scheme_settlement(core.orders, prepare.tag_order_scheme(core.orders, core.schemes), core.delivered_slabs)


def distributor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each distributor with the period in which it was valid."""
    return versions.distributor_history(_wh(spark, base_dir).raw.distributors_raw)


def sales_restatement(spark: SparkSession, base_dir: str, close_days: int = 5) -> DataFrame:
    """How far each month's sales moved after it was closed."""
    wh = _wh(spark, base_dir)
    return versions.sales_restatement(
        wh.raw.sales_orders_raw, wh.raw.sales_order_items_raw, wh.core.distributors, wh.core.sales_heads, product_of_sku(wh.core.products), close_days
    )


def monthly_closing_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening and closing stock per product, godown and month, without gaps."""
    return stock_history.monthly_closing_stock(_wh(spark, base_dir).core.movements)


def stock_ageing(spark: SparkSession, base_dir: str, as_of: date = credit.AS_OF) -> DataFrame:
    """The receipts that the stock on hand still consists of, first in, first out."""
    return stock_history.stock_ageing(_wh(spark, base_dir).core.movements, as_of)


def product_affinity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products bought together: how often, and how much more than by chance."""
    return analyses.product_affinity(_wh(spark, base_dir).core.lines, _out(spark, out_dir, "product-affinity"))


# ---------------------------------------------------------------- star


def distributor_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).star.dim_distributor.select(*DISTRIBUTOR_DIM_COLUMNS)


def godown_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).star.dim_godown.select(*GODOWN_DIM_COLUMNS)


def sales_fact_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales fact (with surrogate keys); returns its natural columns."""
    stored = write_table(_wh(spark, base_dir).star.keyed_fact_sales, f"{_out(spark, out_dir, 'sales-fact')}/fact_sales")
    return stored.select(*SALES_FACT_COLUMNS)


def movement_fact_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the movement fact (with surrogate keys); returns its natural columns."""
    fact = _wh(spark, base_dir).star.keyed_fact_inventory_movement
    return write_table(fact, f"{_out(spark, out_dir, 'movement-fact')}/fact_inventory_movement").select(*MOVEMENT_FACT_COLUMNS)


# ---------------------------------------------------------------- reports


def sales_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_analysis(_wh(spark, base_dir).star)


def inventory_movement_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inventory_movement_analysis(_wh(spark, base_dir).star)


def distributor_sales_head_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distributor_sales_head_performance(_wh(spark, base_dir).star)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_performance(_wh(spark, base_dir).star)


def sales_head_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_head_performance(_wh(spark, base_dir).star)


def inventory_product_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inventory_product_movement(_wh(spark, base_dir).star)


def godown_inventory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.godown_inventory_summary(_wh(spark, base_dir).star)


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_performance(_wh(spark, base_dir).star)


def executive_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.executive_sales_summary(_wh(spark, base_dir).star)


def approx_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_monthly_activity(_wh(spark, base_dir).star)


# ---------------------------------------------------------------- analyses


def sales_by_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.sales_by_ownership(_wh(spark, base_dir).star.fact_sales)


def movement_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.movement_by_label(_wh(spark, base_dir).star.fact_inventory_movement)


def ownership_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.ownership_totals(reports.distributor_sales_head_performance(_wh(spark, base_dir).star))


def top_distributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.top_distributors(reports.distributor_sales_head_performance(_wh(spark, base_dir).star))


def top_products_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ten products sold best each month, ties kept."""
    return analyses.top_products_by_month(reports.product_performance(_wh(spark, base_dir).star))


def category_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.category_sales_totals(reports.product_performance(_wh(spark, base_dir).star))


def sales_head_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.sales_head_leaderboard(reports.sales_head_performance(_wh(spark, base_dir).star))


def fast_moving_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.fast_moving_products(reports.inventory_product_movement(_wh(spark, base_dir).star))


def slow_moving_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.slow_moving_products(reports.inventory_product_movement(_wh(spark, base_dir).star))


def report_preview(spark: SparkSession, base_dir: str, n: int = 50, out_dir: str | None = None) -> DataFrame:
    """The first ``n`` rows of each aggregated report by period and descending main
    measure, as one table: report name, position in the preview and the row as JSON. The facts are stored
    first, since all reports read them."""
    from pyspark.sql import Window

    from stockstar.plans import refresh

    star = refresh.store_facts(_wh(spark, base_dir).star, _out(spark, out_dir, "preview"))
    out = None
    for name, (order_by, grain) in analyses.PREVIEW_ORDER.items():
        rep = reports.REPORTS[name](star)
        top = analyses.report_preview(rep, order_by, grain, n)
        w = Window.orderBy(*analyses.preview_ordering(order_by, grain))
        part = top.select(
            F.lit(name).alias("report_name"),
            F.row_number().over(w).alias("preview_position"),
            F.to_json(F.struct(*[F.col(c) for c in rep.columns])).alias("row_json"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- staging and quality


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    from stockstar.session import run_folder

    return out_dir.rstrip("/") if out_dir else run_folder(spark, purpose)


def staging_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every raw delivery as a staging table and profile it per table."""
    from stockstar.plans import refresh

    return refresh.staging_load(_wh(spark, base_dir).raw, _out(spark, out_dir, "staging"))


def staging_tsv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every staged table as tab-separated load files; rows written per table."""
    from stockstar.plans import refresh

    return refresh.staging_tsv_export(_wh(spark, base_dir).raw, _out(spark, out_dir, "tsv"))


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row count per staging, core and star table."""
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    c, s = wh.core, wh.star
    parts = [
        quality._count_row(wh.raw.sales_orders_raw, layer="staging", table_name="sales_orders_raw"),
        quality._count_row(wh.raw.sales_order_items_raw, layer="staging", table_name="sales_order_items_raw"),
        quality._count_row(c.distributors, layer="core", table_name="distributor"),
        quality._count_row(c.categories, layer="core", table_name="product_category"),
        quality._count_row(c.products, layer="core", table_name="product"),
        quality._count_row(c.orders, layer="core", table_name="sales_order"),
        quality._count_row(c.lines, layer="core", table_name="sales_order_item"),
        quality._count_row(c.dispatches, layer="core", table_name="dispatch"),
        quality._count_row(c.movements, layer="core", table_name="inventory_movement"),
        quality._count_row(c.price_history, layer="core", table_name="price_history"),
        quality._count_row(c.schemes, layer="core", table_name="scheme"),
        quality._count_row(s.dim_date, layer="star", table_name="dim_date"),
        quality._count_row(s.dim_product, layer="star", table_name="dim_product"),
        quality._count_row(s.dim_geography, layer="star", table_name="dim_geography"),
        quality._count_row(s.dim_sales_head, layer="star", table_name="dim_sales_head"),
        quality._count_row(s.dim_distributor, layer="star", table_name="dim_distributor"),
        quality._count_row(s.dim_godown, layer="star", table_name="dim_godown"),
        quality._count_row(s.fact_sales, layer="star", table_name="fact_sales"),
        quality._count_row(s.fact_inventory_movement, layer="star", table_name="fact_inventory_movement"),
    ]
    return quality._union(parts)


def duplicate_staged_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    raw = _wh(spark, base_dir).raw
    return quality.duplicate_staged_ids(raw.sales_orders_raw, raw.sales_order_items_raw)


def blank_product_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    return quality.blank_keys(_wh(spark, base_dir).raw.products_raw, "sku", ["product_id", "sku", "category_name"])


def master_value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    raw = _wh(spark, base_dir).raw
    return (
        quality.value_distribution(raw.products_raw, "category_name", "category")
        .unionByName(quality.value_distribution(raw.distributors_raw, "city", "city"))
        .orderBy("attribute", F.col("row_count").desc(), F.col("value").asc_nulls_first())
    )


def master_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable listings of the masters for a person: categories, products with category,
    distributors with region, assignments with both names, scheme slabs and payments with
    the distributor who made them. One row per listed item, as JSON."""
    core = _wh(spark, base_dir).core
    heads = F.broadcast(core.sales_heads.select("sales_head_id", "sales_head_name"))
    listings = {
        "categories": (core.categories, ["category_id"], "category_id", "category_name"),
        "products": (
            core.products.select("product_id", "sku", "product_name", "category_name", "is_active"),
            ["product_id", "sku"],
            "product_id",
            "product_name",
        ),
        "distributors": (
            core.distributors.select("distributor_id", "distributor_name", "region_name", "city", "activity_tier"),
            ["distributor_id"],
            "distributor_id",
            "distributor_name",
        ),
        "assignments": (
            core.assignments.join(core.distributors.select("distributor_id", "distributor_name"), "distributor_id").join(heads, "sales_head_id"),
            ["assignment_id"],
            "assignment_id",
            "distributor_name",
        ),
        "scheme_slabs": (
            core.slabs.join(core.schemes.select("scheme_id", "scheme_name"), "scheme_id"),
            ["scheme_id", "min_turnover"],
            "scheme_slab_id",
            "slab_name",
        ),
        "payments": (
            core.payments.join(core.distributors.select("distributor_id", "distributor_name"), "distributor_id"),
            ["payment_id"],
            "payment_id",
            "distributor_name",
        ),
    }
    out = None
    for name, (df, order, id_col, label) in listings.items():
        part = df.select(
            F.lit(name).alias("listing"),
            F.col(id_col).cast("bigint").alias("item_id"),
            F.col(label).cast("string").alias("item_name"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("detail"),
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        )
        part = part.select("listing", "item_id", "item_name", "detail")
        out = part if out is None else out.unionByName(part)
    return out


def transaction_previews(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """``n``-row samples of orders (with names), order numbers, lines, order totals,
    dispatches, movements (with the source godown), price-list headers and price history,
    each ordered by its unique key so the sample is repeatable."""
    from stockstar.plans import prepare

    wh = _wh(spark, base_dir)
    core = wh.core
    orders_named = core.orders.join(core.distributors.select("distributor_id", "distributor_name"), "distributor_id").join(
        F.broadcast(core.sales_heads.select("sales_head_id", "sales_head_name")), "sales_head_id"
    )
    gd = F.broadcast(core.godowns.select(F.col("godown_id").alias("from_godown_id"), F.col("godown_name").alias("from_godown_name")))
    previews = {
        "orders": (orders_named, ["sales_order_id"]),
        "order_numbers": (core.orders.select("sales_order_id", "order_number", "order_date"), ["sales_order_id"]),
        "order_lines": (core.lines, ["sales_order_item_id"]),
        "order_totals": (core.orders.select("sales_order_id", "total_amount"), ["sales_order_id"]),
        "dispatches": (core.dispatches, ["dispatch_id"]),
        "movements": (core.movements.join(gd, "from_godown_id", "left"), ["movement_type", "reference_id", "sales_order_item_id"]),
        "price_lists": (prepare.weekly_price_lists(spark, core.branches), ["price_list_id"]),
        "price_history": (core.price_history, ["price_history_id"]),
    }
    out = None
    for name, (df, order) in previews.items():
        top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
        part = top.select(F.lit(name).alias("preview"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def movement_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    return quality.movement_type_totals(_wh(spark, base_dir).core.movements)


def orders_without_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    core = _wh(spark, base_dir).core
    return quality.orders_without_dispatch(core.orders, core.dispatches)


def orders_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    core = _wh(spark, base_dir).core
    return quality.orders_without_items(core.orders, core.lines)


def negative_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    return quality.negative_stock(wh.core.movements, wh.core.products, wh.star.dim_godown)


def completed_dispatch_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    core = _wh(spark, base_dir).core
    return quality.completed_dispatch_coverage(core.orders, core.dispatches)


def core_health(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    core = _wh(spark, base_dir).core
    return quality.core_health(core.orders, core.lines, core.products, core.distributors, core.sales_heads)


def constraint_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the core schema's key, reference and check rules."""
    from stockstar.plans.constraints import constraint_counts

    core = _wh(spark, base_dir).core
    return constraint_counts(core.orders, core.lines, core.dispatches, core.movements, core.products)


def reconcile_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    c, s = wh.core, wh.star
    return quality.reconcile_counts(
        [
            ("product", c.products, s.dim_product),
            ("geography", c.branches, s.dim_geography),
            ("sales_head", c.sales_heads, s.dim_sales_head),
            ("distributor", c.distributors, s.dim_distributor),
            ("godown", c.godowns, s.dim_godown),
        ]
    )


def incomplete_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    return quality.incomplete_dimensions(wh.core.products, wh.star.dim_sales_head, wh.star.dim_distributor, wh.star.dim_godown)


def reconcile_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    return quality.reconcile_sales(operational.sales_detail(wh.core), wh.star.fact_sales)


def sales_flag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    return quality.sales_flag_distribution(_wh(spark, base_dir).star.fact_sales)


def assigned_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    s = _wh(spark, base_dir).star
    return quality.assigned_vs_actual(s.fact_sales, s.dim_distributor, s.dim_sales_head)


def reconcile_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    wh = _wh(spark, base_dir)
    return quality.reconcile_movements(wh.core.movements, wh.star.fact_inventory_movement)


def net_inventory_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    return quality.net_inventory_totals(_wh(spark, base_dir).star.fact_inventory_movement)


def missing_fact_keys(spark: SparkSession, base_dir: str, star_dir: str | None = None) -> DataFrame:
    """Rows of the stored facts that lack a dimension key. ``star_dir`` holds the stored
    fact_sales and fact_inventory_movement; without it both are built and stored first."""
    from stockstar.plans import quality

    if star_dir is None:
        star_dir = _out(spark, None, "facts")
        sales_fact_build(spark, base_dir, star_dir)
        movement_fact_build(spark, base_dir, star_dir)
    return quality.missing_fact_keys(*[spark.read.parquet(f"{star_dir.rstrip('/')}/{t}") for t in ("fact_sales", "fact_inventory_movement")])


def reconcile_sales_views(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales of each sales report beside the total of the sales fact, which is stored first."""
    from stockstar.plans import refresh

    star = refresh.store_fact(_wh(spark, base_dir).star, _out(spark, out_dir, "sales-views"), "fact_sales")
    return refresh.sales_view_totals(star)


def reconcile_inventory_views(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inward, outward and net of each inventory report beside the totals of the movement fact, which is stored first."""
    from stockstar.plans import refresh

    star = refresh.store_fact(_wh(spark, base_dir).star, _out(spark, out_dir, "inventory-views"), "fact_inventory_movement")
    return refresh.inventory_view_totals(star)


def star_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import quality

    s = _wh(spark, base_dir).star
    return quality.star_duplicate_keys(
        [
            ("dim_product", s.dim_product, ["product_id"]),
            ("dim_geography", s.dim_geography, ["branch_id"]),
            ("dim_sales_head", s.dim_sales_head, ["sales_head_id"]),
            ("dim_distributor", s.dim_distributor, ["distributor_id"]),
            ("dim_godown", s.dim_godown, ["godown_id"]),
            ("fact_sales", s.fact_sales, ["sales_order_item_id"]),
            ("fact_inventory_movement", s.fact_inventory_movement, ["movement_type", "reference_id", "product_id"]),
        ]
    )


# ---------------------------------------------------------------- anomalies and repair


def inward_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inward movements above a million units dated after 2019, largest first."""
    from stockstar.plans import repair

    wh = _wh(spark, base_dir)
    return repair.inward_anomalies(wh.star.fact_inventory_movement, wh.core.products)


def inventory_anomaly_repair(spark: SparkSession, base_dir: str, corrections: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Back up suspect inward movements (once), apply guarded corrections, write the
    corrected ledger as a new version, rebuild the movement fact from it and recheck.

    Without a ``corrections`` table no quantity changes. ``repair.suggest_corrections`` proposes
    corrections for a person to confirm. Returns the stored ledger; the recheck results are
    stored next to it.
    """
    from stockstar.plans import repair

    wh = _wh(spark, base_dir)
    out = _out(spark, out_dir, "repair")
    ledger = wh.core.movements.select(*MOVEMENT_COLUMNS)
    anomalies = repair.inward_anomalies(wh.star.fact_inventory_movement, wh.core.products)
    suspects = ledger.join(
        anomalies.select("reference_id", "product_id", F.lit("INWARD").alias("movement_type")),
        ["reference_id", "product_id", "movement_type"],
        "left_semi",
    )
    repair.backup_rows(suspects, f"{out}/movement_backup")
    corrected_path = f"{out}/ledger_corrected"
    corrected = ledger if corrections is None else repair.apply_corrections(ledger, corrections)
    corrected.write.mode("overwrite").parquet(corrected_path)
    stored = spark.read.parquet(corrected_path)
    repair.rebuild_inventory_fact(stored, wh.star, wh.core.products, out)
    return stored


def rebalance_inward(spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Change one inward receipt so that total inward is 1.20 × total outward, and write the ledger
    as a new version. When the receipt's quantity would not stay above 0, nothing is
    written and no row returned; ``strict`` raises instead."""
    from stockstar.plans import repair

    out = _out(spark, out_dir, "rebalance")
    ledger = write_table(_wh(spark, base_dir).core.movements.select(*MOVEMENT_COLUMNS), f"{out}/ledger")
    plan = write_table(repair.rebalance_plan(ledger), f"{out}/rebalance_plan")
    if not plan.isEmpty():
        write_table(repair.apply_rebalance(ledger, plan), f"{out}/ledger_rebalanced")
    elif strict:
        raise ValueError("no inward receipt can take the change and stay above 0")
    else:
        log.error("Inward stock is not rebalanced: the first receipt would not stay above 0")
    return plan


# ---------------------------------------------------------------- preparation


def product_seed_master(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the numbered product master made from the cleaned seed; returns its categories."""
    from stockstar.plans import prepare

    out = _out(spark, out_dir, "seed")
    seed = prepare.product_seed(_wh(spark, base_dir).raw.products_raw)
    categories = write_table(prepare.encode_categories(seed), f"{out}/product_category")
    write_table(prepare.product_master(seed, categories), f"{out}/product_master")
    return categories


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    return prepare.clean_prices(_wh(spark, base_dir).raw.products_raw)


def price_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    return prepare.price_periods(_wh(spark, base_dir).core.price_history)


def price_on_date(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    return prepare.price_on_date(core.lines, core.orders, core.price_history, core.raw.products_raw)


def weekly_price_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    return prepare.weekly_price_lists(spark, _wh(spark, base_dir).core.branches)


def price_list_items(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    headers = prepare.weekly_price_lists(spark, core.branches)
    return prepare.price_list_items(headers, core.products, core.price_history, core.raw.products_raw)


def tag_order_scheme(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    return prepare.tag_order_scheme(core.orders, core.schemes)


def price_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines repriced from the history; lines without a price period go to a rejects
    output."""
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    ok, bad = prepare.price_order_lines(core.lines, core.orders, core.price_history)
    write_table(bad, f"{_out(spark, out_dir, 'repriced')}/price_order_line_rejects")
    return ok


def inventory_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    return prepare.inventory_snapshot(_wh(spark, base_dir).core.movements)


def assign_distributor_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare

    core = _wh(spark, base_dir).core
    return prepare.assign_distributor_owner(core.distributors, core.current_distributors, core.raw.sales_heads_raw)


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    from stockstar.plans import prepare
    from stockstar.functions.parse import parse_date
    from stockstar.operators.versions import latest_version

    core = _wh(spark, base_dir).core
    current = latest_version(core.raw.sales_orders_raw, ["sales_order_id"]).withColumn("order_date", parse_date("order_date"))
    return prepare.enrich_orders(current, core.current_distributors, core.raw.sales_heads_raw)


def derive_dispatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dispatch per core order that is not cancelled, with built consignment notes."""
    from stockstar.plans import prepare

    return prepare.derive_dispatches(_wh(spark, base_dir).core.orders)


# ---------------------------------------------------------------- refreshes


def core_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load staging into core (gated on constraints) and report loaded and rejected rows."""
    from stockstar.plans import refresh

    return refresh.core_refresh(_wh(spark, base_dir).core, _out(spark, out_dir, "core"))


def warehouse_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild, reconcile and publish the star; row counts per star table."""
    from stockstar.plans import refresh

    return refresh.warehouse_refresh(_wh(spark, base_dir).star, _out(spark, out_dir, "star"))


def report_views_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the layer namespaces and publish every report as a view in ``rpt``."""
    from stockstar.plans import refresh

    return refresh.report_views_publish(spark, _wh(spark, base_dir).star, _out(spark, out_dir, "publish"))


def incremental_order_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the order deliveries that are new since the last run into the orders stored under
    ``out_dir``. Returns the stored orders that pass the core checks; the others are quarantined."""
    from stockstar.operators.quarantine import rejects
    from stockstar.plans import core as plans
    from stockstar.plans import refresh

    core, out = _wh(spark, base_dir).core, _out(spark, out_dir, "orders")
    orders = refresh.merge_orders(core.raw.sales_orders_raw, out)
    checked = plans.check_order_versions(orders, core.distributors, core.sales_heads)
    write_table(rejects(checked, "sales_orders_raw", "sales_order_id"), f"{out}/quarantine")
    return checked.where(F.col("_reason").isNull()).select(
        "sales_order_id", "order_number", "order_date", "distributor_id", "sales_head_id", "order_status", "loaded_at"
    )


def staging_tsv_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Control totals per column of the staging tables loaded from tab-separated exports."""
    from stockstar.plans import refresh

    return refresh.staging_tsv_load(_wh(spark, base_dir).raw, _out(spark, out_dir, "tsv-load"))


def core_publish_valid(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows stored and set aside per core table, after publishing a core without broken rules."""
    from stockstar.plans import refresh

    return refresh.core_publish_valid(_wh(spark, base_dir).core, _out(spark, out_dir, "valid-core"))
