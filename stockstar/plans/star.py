"""The star schema: a calendar, five dimensions and two facts.

Dimensions hold current state with surrogate keys. The facts keep their natural ids next
to the surrogate keys so that checks can compare them with core. Keys of the bounded
dimensions are numbered in one block; the distributor dimension, which grows with the
business, is numbered in id blocks (see ``assign_keys``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstar.functions.calendar import date_key, month_name, quarter_name, sunday_week_number, year_month
from stockstar.operators.keys import assign_keys
from stockstar.plans.core import CoreLayer
from stockstar.plans.operational import sales_lines

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

MONTH_COLUMNS = ["year_number", "month_number", "month_name", "year_month", "quarter_number", "quarter_name"]
DAY_COLUMNS = [
    "date_key",
    "full_date",
    "day_number",
    "day_name",
    "week_number",
    *MONTH_COLUMNS,
    "is_weekend",
    "is_holiday",
    "holiday_name",
]


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        sunday_week_number(d).alias("week_number"),
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        year_month(d).alias("year_month"),
        F.quarter(d).alias("quarter_number"),
        quarter_name(d).alias("quarter_name"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    ).select(*DAY_COLUMNS)


def dim_month(calendar: DataFrame) -> DataFrame:
    """The months of the calendar, keyed ``yyyyMM``; reports aggregate on this key and
    attach the month labels afterwards."""
    return (
        calendar.select((F.col("date_key") / 100).cast("int").alias("month_key"), *MONTH_COLUMNS)
        .dropDuplicates(["month_key"])
    )


def month_key_of(date_key_col: str) -> F.Column:
    return F.floor(F.col(date_key_col) / 100).cast("int")


def month_columns(month_key_col: str = "month_key") -> list[F.Column]:
    """The calendar's month attributes computed from a ``yyyyMM`` key, with the same
    expressions the date dimension uses; reports attach them after aggregating."""
    k = F.col(month_key_col)
    first_day = F.make_date(F.floor(k / 100).cast("int"), (k % 100).cast("int"), F.lit(1))
    return [
        F.year(first_day).alias("year_number"),
        F.month(first_day).alias("month_number"),
        month_name(first_day).alias("month_name"),
        year_month(first_day).alias("year_month"),
        F.quarter(first_day).alias("quarter_number"),
        quarter_name(first_day).alias("quarter_name"),
    ]


def in_calendar(date_col: str, start: date, end: date) -> F.Column:
    """The calendar is every day from ``start`` to ``end``, so membership is a range test."""
    return F.col(date_col).between(F.lit(start), F.lit(end))


def dim_product(core: CoreLayer) -> DataFrame:
    p = core.products.select(
        "product_id",
        "sku",
        "product_name",
        "category_id",
        F.coalesce(F.col("category_name"), F.lit("Unknown")).alias("category_name"),
        F.coalesce(F.col("is_active"), F.lit(1)).alias("is_active"),
    )
    return assign_keys(p, "product_key", ["product_id", "sku", "product_name", "is_active"])


def dim_geography(core: CoreLayer) -> DataFrame:
    """One row per branch with its region."""
    g = core.branches.join(F.broadcast(core.regions), "region_name", "left").select(
        "region_id",
        "region_name",
        "branch_id",
        "branch_name",
        F.coalesce(F.col("is_active"), F.lit(1)).alias("is_active"),
    )
    return assign_keys(g, "geography_key", ["branch_id"])


def dim_sales_head(core: CoreLayer) -> DataFrame:
    h = core.sales_heads.join(F.broadcast(core.regions), "region_name", "left").select(
        "sales_head_id",
        "sales_head_name",
        "branch_id",
        "branch_name",
        "region_id",
        "region_name",
        F.coalesce(F.col("is_active"), F.lit(1)).alias("is_active"),
    )
    return assign_keys(h, "sales_head_key", ["sales_head_id"])


DISTRIBUTOR_DIM_COLUMNS = [
    "distributor_id",
    "distributor_name",
    "city",
    "state_name",
    "broad_region_name",
    "assigned_sales_head_id",
    "assigned_sales_head_name",
    "assigned_sales_head_branch",
    "assigned_sales_head_base_region",
    "credit_limit",
    "activity_tier",
    "is_active",
]


def dim_distributor(core: CoreLayer, block_size: int = 1 << 16) -> DataFrame:
    """Distributors with their own ("broad") region and their owner's name, home branch
    and that branch's region (NULL when the owner is NULL or unknown)."""
    owners = F.broadcast(
        core.sales_heads.select(
            F.col("sales_head_id").alias("assigned_sales_head_id"),
            F.col("sales_head_name").alias("assigned_sales_head_name"),
            F.col("branch_name").alias("assigned_sales_head_branch"),
            F.col("region_name").alias("assigned_sales_head_base_region"),
        )
    )
    d = core.distributors.select(
        "distributor_id",
        "distributor_name",
        "city",
        "state_name",
        F.col("region_id").alias("broad_region_id"),
        F.col("region_name").alias("broad_region_name"),
        F.col("sales_head_id").alias("assigned_sales_head_id"),
        F.col("credit_limit").cast("decimal(12,2)").alias("credit_limit"),
        "activity_tier",
        F.coalesce(F.col("is_active"), F.lit(1)).alias("is_active"),
    ).join(owners, "assigned_sales_head_id", "left")
    keyed = assign_keys(
        d, "distributor_key", ["distributor_id"], block=F.floor(F.col("distributor_id") / block_size).cast("bigint")
    )
    return keyed.select("distributor_key", *DISTRIBUTOR_DIM_COLUMNS, "broad_region_id")


GODOWN_DIM_COLUMNS = ["godown_id", "godown_name", "location", "is_central", "branch_id", "branch_name", "region_name"]


def dim_godown(core: CoreLayer) -> DataFrame:
    """Godowns with location, central flag, branch and region; a central godown has
    neither branch nor region even when the delivery names one."""
    geo = F.broadcast(
        core.branches.select("branch_id", "branch_name", "region_name").join(F.broadcast(core.regions), "region_name", "left")
    )
    g = core.godowns.join(geo, "branch_id", "left").select(*GODOWN_DIM_COLUMNS, "region_id")
    return assign_keys(g, "godown_key", ["godown_id"])


SALES_FACT_COLUMNS = [
    "sales_order_item_id",
    "sales_order_id",
    "order_number",
    "order_date_key",
    "product_id",
    "distributor_id",
    "sales_head_id",
    "branch_id",
    "quantity",
    "unit_price",
    "discount_percent",
    "line_total",
    "order_status",
    "is_cross_base_region_sale",
    "is_outside_assigned_sales_head",
]


def sales_fact_rows(lines: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per sales line dated inside the calendar, keyed by natural ids.

    ``lines`` is the widened sales detail (``sales_lines``), in which the product,
    distributor, sales head and branch already exist, so only the date can drop a row.
    The line total is rounded half up to 2 decimals per line. The flags compare the
    distributor's own region with the selling region, and the distributor's owner with
    the order's sales head; a NULL on either side gives 0.
    """
    return lines.where(in_calendar("order_date", start, end)).select(
        F.col("sales_order_item_id").alias("fact_sales_key"),
        "sales_order_item_id",
        "sales_order_id",
        "order_number",
        date_key("order_date").alias("order_date_key"),
        "product_id",
        "distributor_id",
        "sales_head_id",
        "branch_id",
        "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        "discount_percent",
        F.round(F.col("line_total"), 2).cast("decimal(14,2)").alias("line_total"),
        "order_status",
        F.when(F.col("distributor_region_name") != F.col("region_name"), 1).otherwise(0).alias("is_cross_base_region_sale"),
        F.when(F.col("distributor_owner_id") != F.col("sales_head_id"), 1).otherwise(0).alias("is_outside_assigned_sales_head"),
    )


def product_key_lookup(products: DataFrame) -> DataFrame:
    """One product key per product id (the first), so a product id that the catalogue
    carries under two SKUs or names never doubles a fact row."""
    return products.groupBy("product_id").agg(F.min("product_key").alias("product_key"))


def fact_sales(rows: DataFrame, calendar: DataFrame, products: DataFrame, distributors: DataFrame, sales_heads: DataFrame, geography: DataFrame) -> DataFrame:
    """The stored sales fact: ``sales_fact_rows`` with the surrogate keys of all five
    dimensions, looked up by inner join as a star requires. The item id doubles as the
    fact key."""
    keyed = (
        rows.join(F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"))), "order_date_key")
        .join(F.broadcast(product_key_lookup(products)), "product_id")
        .join(distributors.select("distributor_id", "distributor_key"), "distributor_id")
        .join(F.broadcast(sales_heads.select("sales_head_id", "sales_head_key")), "sales_head_id")
        .join(F.broadcast(geography.select("branch_id", "geography_key")), "branch_id")
    )
    return keyed.select(
        "fact_sales_key",
        *SALES_FACT_COLUMNS,
        "product_key",
        "distributor_key",
        "sales_head_key",
        "geography_key",
    )


MOVEMENT_FACT_COLUMNS = [
    "movement_type",
    "product_id",
    "movement_date_key",
    "from_godown_id",
    "to_godown_id",
    "quantity",
    "inward_quantity",
    "outward_quantity",
    "reference_id",
]


def movement_fact_rows(movements: DataFrame, products: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per ledger movement dated inside the calendar whose product is loaded.

    Quantity is split into inward and outward parts; any other type keeps its quantity
    but adds 0 to both.
    """
    m = movements.where(in_calendar("movement_date", start, end)).join(
        F.broadcast(products.select("product_id").distinct()), "product_id", "left_semi"
    )
    extra = ["movement_id"] if "movement_id" in movements.columns else []
    return m.select(
        *extra,
        "movement_type",
        "product_id",
        date_key("movement_date").alias("movement_date_key"),
        "from_godown_id",
        "to_godown_id",
        "quantity",
        F.when(F.col("movement_type") == "INWARD", F.col("quantity")).otherwise(F.lit(0)).cast("bigint").alias("inward_quantity"),
        F.when(F.col("movement_type") == "OUTWARD", F.col("quantity")).otherwise(F.lit(0)).cast("bigint").alias("outward_quantity"),
        "reference_id",
    )


def fact_inventory_movement(rows: DataFrame, calendar: DataFrame, products: DataFrame, godowns: DataFrame) -> DataFrame:
    """The stored movement fact: ``movement_fact_rows`` with date and product keys (inner)
    and both godown keys (looked up without dropping a miss)."""
    g = godowns.select("godown_id", "godown_key")
    keyed = (
        rows.join(F.broadcast(calendar.select(F.col("date_key").alias("movement_date_key"))), "movement_date_key")
        .join(F.broadcast(product_key_lookup(products)), "product_id")
        .join(F.broadcast(g.withColumnsRenamed({"godown_id": "from_godown_id", "godown_key": "from_godown_key"})), "from_godown_id", "left")
        .join(F.broadcast(g.withColumnsRenamed({"godown_id": "to_godown_id", "godown_key": "to_godown_key"})), "to_godown_id", "left")
    )
    extra = ["movement_id"] if "movement_id" in rows.columns else []
    return keyed.select(*extra, *MOVEMENT_FACT_COLUMNS, "product_key", "from_godown_key", "to_godown_key")


# Dimensions are bounded by the masters (or by the calendar range) and are read by
# every fact build and report, so each is computed once and kept.
PERSISTED_DIMS = frozenset(
    {"dim_date", "dim_month", "dim_product", "dim_geography", "dim_sales_head", "dim_distributor", "dim_godown"}
)


# The widened sales lines and the movement fact rows, read by every report of a session;
# kept only when the session asks for it (``keep_facts``).
KEPT_STAR_FACTS = frozenset({"sales_lines", "fact_inventory_movement"})


@dataclass
class StarLayer:
    """Dimensions and facts over one core layer, built lazily."""

    core: CoreLayer
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
    persist_dims: bool = True
    keep_facts: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.core.spark

    def _get(self, name, build):
        if name not in self._memo:
            df = build()
            if (self.persist_dims and name in PERSISTED_DIMS) or (self.keep_facts and name in KEPT_STAR_FACTS):
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._memo[name] = df
        return self._memo[name]

    def release(self) -> None:
        """Drop the kept dimensions of this layer."""
        for name, df in self._memo.items():
            if name in PERSISTED_DIMS or name in KEPT_STAR_FACTS:
                df.unpersist()
        self._memo.clear()

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.spark, self.calendar_start, self.calendar_end))

    @property
    def dim_month(self) -> DataFrame:
        return self._get("dim_month", lambda: dim_month(self.dim_date))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(self.core))

    @property
    def dim_geography(self) -> DataFrame:
        return self._get("dim_geography", lambda: dim_geography(self.core))

    @property
    def dim_sales_head(self) -> DataFrame:
        return self._get("dim_sales_head", lambda: dim_sales_head(self.core))

    @property
    def dim_distributor(self) -> DataFrame:
        return self._get("dim_distributor", lambda: dim_distributor(self.core))

    @property
    def dim_godown(self) -> DataFrame:
        return self._get("dim_godown", lambda: dim_godown(self.core))

    @property
    def sales_lines(self) -> DataFrame:
        return self._get("sales_lines", lambda: sales_lines(self.core))

    @property
    def fact_sales(self) -> DataFrame:
        """Sales fact rows with natural ids (what the reports read)."""
        return self._get("fact_sales", lambda: sales_fact_rows(self.sales_lines, self.calendar_start, self.calendar_end))

    @property
    def fact_inventory_movement(self) -> DataFrame:
        """Movement fact rows with natural ids (what the reports read)."""
        return self._get(
            "fact_inventory_movement",
            lambda: movement_fact_rows(self.core.movements, self.core.products, self.calendar_start, self.calendar_end),
        )

    @property
    def keyed_fact_sales(self) -> DataFrame:
        """The sales fact with the surrogate keys of all five dimensions, as stored."""
        return self._get(
            "keyed_fact_sales",
            lambda: fact_sales(
                self.fact_sales, self.dim_date, self.dim_product, self.dim_distributor, self.dim_sales_head, self.dim_geography
            ),
        )

    @property
    def keyed_fact_inventory_movement(self) -> DataFrame:
        """The movement fact with date, product and godown surrogate keys, as stored."""
        return self._get(
            "keyed_fact_inventory_movement",
            lambda: fact_inventory_movement(self.fact_inventory_movement, self.dim_date, self.dim_product, self.dim_godown),
        )
