"""Staging to core: typed, linked tables with rejected rows quarantined.

Conventions shared by every loader:

* text is trimmed of spaces and blank text is NULL; comparisons are exact (case matters);
* for an id delivered several times only the row with the latest ``loaded_at`` counts,
  and exact repeats count once;
* values are parsed strictly (see ``stockstar.functions.parse``);
* source ids are kept as core keys, so a rejected order can never shift the keys of
  the orders loaded after it.

Each loader is a pure function of DataFrames. ``CoreLayer`` wires them over one set of
raw deliveries and keeps each result as a lazy DataFrame, so a report built on top is a
single plan that Catalyst optimizes end to end.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockstar.functions import clean_text, exact_flag, line_total, parse_date, parse_decimal, parse_int, trimmed_flag
from stockstar.operators.keys import assign_keys
from stockstar.operators.quarantine import first_failure, rejects
from stockstar.operators.spread import spread_join
from stockstar.operators.versions import latest_version, one_per_key
from stockstar.sources.staging import RawTables

DEFAULT_BRAND = "House Brand"
ASSIGNMENT_START = date(2020, 1, 1)

# The five standard turnover slabs of a scheme:
# (slab_name, min_turnover, max_turnover, benefit_type, benefit_value).
STANDARD_SLABS = [
    ("No Benefit", Decimal("0"), Decimal("499999"), "None", Decimal("0")),
    ("Silver Slab", Decimal("500000"), Decimal("999999"), "CashbackPercent", Decimal("1.5")),
    ("Gold Slab", Decimal("1000000"), Decimal("2499999"), "CashbackPercent", Decimal("2.5")),
    ("Platinum Slab", Decimal("2500000"), Decimal("4999999"), "GiftOrCashback", Decimal("3.5")),
    ("Diamond Slab", Decimal("5000000"), Decimal("999999999"), "GiftOrCashback", Decimal("5.0")),
]

SLAB_SCHEMA = T.StructType(
    [
        T.StructField("slab_order", T.IntegerType(), False),
        T.StructField("slab_name", T.StringType(), False),
        T.StructField("min_turnover", T.DecimalType(18, 2), False),
        T.StructField("max_turnover", T.DecimalType(18, 2), False),
        T.StructField("benefit_type", T.StringType(), False),
        T.StructField("benefit_value", T.DecimalType(10, 2), False),
    ]
)


def _flagged(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Keys of ``df`` with a constant TRUE column, for a left join that tests existence.

    ``df`` must hold each key once (core tables do, being one row per id).
    """
    return df.select(F.col(key), F.lit(True).alias(flag))


# ---------------------------------------------------------------- organisation masters


def load_branches(branches_raw: DataFrame) -> DataFrame:
    """One row per branch id with trimmed text and typed flags; ``region_name`` is the
    branch's trimmed region text."""
    b = one_per_key(branches_raw, ["branch_id"])
    return b.select(
        "branch_id",
        clean_text("branch_name").alias("branch_name"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("region").alias("region_name"),
        trimmed_flag("is_head_branch").alias("is_head_branch"),
        trimmed_flag("is_active").alias("is_active"),
    )


def load_regions(branches: DataFrame) -> DataFrame:
    """Distinct non-NULL branch regions, keyed in name order."""
    names = branches.select("region_name").where(F.col("region_name").isNotNull()).distinct()
    return assign_keys(names, "region_id", ["region_name"]).select("region_id", "region_name")


def load_sales_heads(sales_heads_raw: DataFrame, branches: DataFrame) -> DataFrame:
    """Sales heads with their home branch; a head's region is its branch's region, never
    its own region text."""
    h = one_per_key(sales_heads_raw, ["sales_head_id"])
    heads = h.select(
        "sales_head_id",
        clean_text("sales_head_name").alias("sales_head_name"),
        F.col("home_branch_id").alias("branch_id"),
        trimmed_flag("is_active").alias("is_active"),
    )
    geo = F.broadcast(branches.select("branch_id", "branch_name", "region_name"))
    return heads.join(geo, "branch_id", "left").select(
        "sales_head_id", "sales_head_name", "branch_id", "branch_name", "region_name", "is_active"
    )


def load_godowns(godowns_raw: DataFrame) -> DataFrame:
    """Godowns; the main godown is central and has no branch even if one is delivered."""
    g = one_per_key(godowns_raw, ["godown_id"])
    central = exact_flag("is_main_godown")
    return g.select(
        "godown_id",
        clean_text("godown_name").alias("godown_name"),
        F.when(central == 1, F.lit(None).cast("bigint")).otherwise(F.col("branch_id")).alias("branch_id"),
        clean_text("city").alias("location"),
        clean_text("state").alias("state"),
        central.alias("is_central"),
        trimmed_flag("is_active").alias("is_active"),
    )


# ---------------------------------------------------------------- products


def load_categories(categories_raw: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank category names; 'torch' and 'Torch' are two categories.

    Keys follow the smallest delivered category id of each name, then the name.
    """
    named = categories_raw.select(clean_text("category_name").alias("category_name"), "category_id").where(
        F.col("category_name").isNotNull()
    )
    firsts = named.groupBy("category_name").agg(F.min("category_id").alias("_first_id"))
    keyed = assign_keys(firsts, "category_id", [F.col("_first_id").asc_nulls_last(), F.col("category_name")])
    return keyed.select("category_id", "category_name", F.lit(1).alias("is_active"))


def load_products(products_raw: DataFrame, categories: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Products with a non-blank SKU and a known category.

    ``product_name`` is the raw category name, a space and the model number (NULL read as
    empty), trimmed as a whole. Active only when the raw flag is exactly '1'. One row per
    distinct combination of the loaded columns; the status, prices and raw category id are
    not used here.
    """
    p = products_raw.select(
        "product_id",
        clean_text("sku").alias("sku"),
        clean_text("category_name").alias("category_name"),
        F.trim(F.concat(F.coalesce(F.col("category_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("model_number"), F.lit("")))).alias(
            "product_name"
        ),
        F.lit("PCS").alias("unit_of_measure"),
        exact_flag("is_active", trim=False).alias("is_active"),
    ).where(F.col("sku").isNotNull())
    cats = F.broadcast(categories.select("category_id", "category_name"))
    return (
        p.join(cats, "category_name")
        .distinct()
        .select(
            "product_id",
            "sku",
            "category_id",
            "category_name",
            "product_name",
            F.lit(brand).alias("brand"),
            "unit_of_measure",
            "is_active",
        )
    )


def rejected_products(products_raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Delivered products that core can't hold, with ``_reason``."""
    p = products_raw.select("product_id", clean_text("sku").alias("sku"), clean_text("category_name").alias("category_name"))
    p = p.join(F.broadcast(_flagged(categories, "category_name", "_known")), "category_name", "left")
    reason = first_failure([("blank_sku", F.col("sku").isNotNull()), ("unknown_category", F.col("_known"))])
    return p.withColumn("_reason", reason).where(F.col("_reason").isNotNull()).distinct()


def product_of_sku(products: DataFrame) -> DataFrame:
    """One product for each SKU, the one with the lowest id, so that a lookup by SKU never
    multiplies rows. Columns: sku, product_id."""
    return products.groupBy("sku").agg(F.min("product_id").alias("product_id"))


def product_attributes(products: DataFrame, *columns: str) -> DataFrame:
    """One row of attributes for each product id: the first by SKU, name and category. A product
    id that was delivered with several SKUs or names keeps a single description."""
    order = ["sku", "product_name", "category_name"]
    first = F.min(F.struct(*order, *[c for c in columns if c not in order])).alias("_first")
    return products.groupBy("product_id").agg(first).select("product_id", *[F.col(f"_first.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------- distributors


def current_distributors(distributors_raw: DataFrame) -> DataFrame:
    """The latest delivered version of each distributor."""
    return latest_version(distributors_raw, ["distributor_id"])


def check_distributors(current: DataFrame, branches: DataFrame) -> DataFrame:
    """Current distributors with parsed columns and ``_reason`` (NULL when loadable)."""
    geo = F.broadcast(
        branches.select(F.col("branch_id").alias("region_branch_id"), F.col("region_name").alias("_region"))
    )
    d = current.join(geo, "region_branch_id", "left")
    name = clean_text("distributor_name")
    credit = parse_decimal("credit_limit", 18, 2)
    return d.select(
        "distributor_id",
        name.alias("distributor_name"),
        F.col("_region").alias("region_name"),
        credit.alias("credit_limit"),
        clean_text("activity_tier").alias("activity_tier"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state_name"),
        F.col("assigned_sales_head_id").alias("sales_head_id"),
        exact_flag("is_active").alias("is_active"),
        "region_branch_id",
        "loaded_at",
        first_failure(
            [
                ("blank_name", name.isNotNull()),
                ("unknown_home_branch_region", F.col("_region").isNotNull()),
                ("invalid_credit_limit", credit.isNotNull()),
            ]
        ).alias("_reason"),
    )


def load_distributors(checked: DataFrame, regions: DataFrame) -> DataFrame:
    ok = checked.where(F.col("_reason").isNull()).drop("_reason")
    return ok.join(F.broadcast(regions), "region_name", "left").select(
        "distributor_id",
        "distributor_name",
        "region_id",
        "region_name",
        "credit_limit",
        "activity_tier",
        "city",
        "state_name",
        "sales_head_id",
        "is_active",
        "region_branch_id",
    )


def load_assignments(current: DataFrame, distributors: DataFrame, sales_heads: DataFrame, start: date = ASSIGNMENT_START) -> DataFrame:
    """One open, active assignment per current staged distributor row and each core
    distributor of the same (trimmed, exact) name, when its owner is a known sales head."""
    staged = current.select(
        clean_text("distributor_name").alias("distributor_name"),
        F.col("assigned_sales_head_id").alias("sales_head_id"),
    ).join(F.broadcast(sales_heads.select("sales_head_id")), "sales_head_id", "left_semi")
    named = distributors.select("distributor_id", "distributor_name")
    return staged.join(named, "distributor_name").select(
        "distributor_id",
        "sales_head_id",
        F.lit(start).alias("assigned_from"),
        F.lit(None).cast("date").alias("assigned_to"),
        F.lit(1).alias("is_active"),
    )


# ---------------------------------------------------------------- orders and lines


# The delivered columns that core orders and lines are built from. Choosing the latest version
# moves whole rows, so the others are left in the files.
ORDER_VERSION_COLUMNS = ["sales_order_id", "order_number", "order_date", "distributor_id", "sales_head_id", "sales_branch_id", "order_status", "loaded_at"]
LINE_VERSION_COLUMNS = ["sales_order_item_id", "sales_order_id", "sku", "quantity", "unit_price", "discount_percent", "loaded_at"]


def check_orders(orders_raw: DataFrame, distributors: DataFrame, sales_heads: DataFrame) -> DataFrame:
    """Current orders with parsed columns and ``_reason``."""
    latest = latest_version(orders_raw.select(*ORDER_VERSION_COLUMNS), ["sales_order_id"])
    return check_order_versions(latest, distributors, sales_heads)


def check_order_versions(o: DataFrame, distributors: DataFrame, sales_heads: DataFrame) -> DataFrame:
    """Order rows with parsed columns and ``_reason``. A column ``_until`` is kept."""
    known = _flagged(distributors, "distributor_id", "_dist_ok")
    o = spread_join(o, known, "distributor_id", by="sales_order_id", how="left").join(
        F.broadcast(_flagged(sales_heads, "sales_head_id", "_head_ok")), "sales_head_id", "left"
    )
    order_date = parse_date("order_date")
    return o.select(
        "sales_order_id",
        clean_text("order_number").alias("order_number"),
        order_date.alias("order_date"),
        "distributor_id",
        "sales_head_id",
        "sales_branch_id",
        clean_text("order_status").alias("order_status"),
        F.lit(1).alias("is_credit"),
        "loaded_at",
        *[c for c in o.columns if c == "_until"],
        first_failure(
            [
                ("invalid_order_date", order_date.isNotNull()),
                ("unknown_distributor", F.col("_dist_ok")),
                ("unknown_sales_head", F.col("_head_ok")),
            ]
        ).alias("_reason"),
    )


def type_lines(li: DataFrame, sku_products: DataFrame, *more: str) -> DataFrame:
    """Order lines with parsed values and the product of their trimmed SKU. ``_line_reason`` is
    what is wrong with the line itself. ``sku_products`` has one product for each SKU."""
    typed = li.select(
        "sales_order_item_id",
        "sales_order_id",
        clean_text("sku").alias("_sku"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price", 18, 2).alias("unit_price"),
        parse_decimal("discount_percent", 5, 2).alias("discount_percent"),
        "loaded_at",
        *more,
    )
    typed = typed.join(F.broadcast(sku_products.toDF("_sku", "product_id")), "_sku", "left")
    reason = first_failure(
        [
            ("unknown_sku", F.col("product_id").isNotNull()),
            ("invalid_quantity", F.col("quantity") > 0),
            ("invalid_unit_price", F.col("unit_price").isNotNull()),
            ("invalid_discount", F.col("discount_percent").isNotNull()),
        ]
    )
    return typed.withColumns({"line_total": line_total("quantity", "unit_price", "discount_percent"), "_line_reason": reason})


def current_lines(items_raw: DataFrame, products: DataFrame) -> DataFrame:
    """The latest version of each order line, typed (see ``type_lines``)."""
    return type_lines(latest_version(items_raw.select(*LINE_VERSION_COLUMNS), ["sales_order_item_id"]), product_of_sku(products))


def check_lines(li: DataFrame, orders: DataFrame, *more: str) -> DataFrame:
    """Typed current lines with ``_reason``, which says whether their order is missing as well, and the
    columns ``more``."""
    li = li.join(_flagged(orders, "sales_order_id", "_order_ok"), "sales_order_id", "left")
    reason = F.when(F.col("_order_ok"), F.col("_line_reason")).otherwise("unknown_order")
    return li.select(*LINE_COLUMNS, "loaded_at", *more, reason.alias("_reason"))


LINE_COLUMNS = ["sales_order_item_id", "sales_order_id", "product_id", "quantity", "unit_price", "discount_percent", "line_total"]
ORDER_COLUMNS = [
    "sales_order_id",
    "order_number",
    "order_date",
    "distributor_id",
    "sales_head_id",
    "sales_branch_id",
    "order_status",
    "is_credit",
    "loaded_at",
]


def refresh_order_totals(orders: DataFrame, lines: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Set each order's ``total_amount`` to the sum of its unrounded lines, rounded half up
    to 2 decimals. An order without lines keeps its previous total (``previous`` holds
    ``sales_order_id, total_amount``), else NULL. Rerunning on the output changes nothing.

    The line sums are grouped by order id, the same key the orders are already
    partitioned on, so the join adds no further shuffle of the orders.
    """
    sums = lines.groupBy("sales_order_id").agg(F.sum("line_total").alias("_line_sum"))
    out = orders.drop("total_amount").join(sums, "sales_order_id", "left")
    fresh = F.round(F.col("_line_sum"), 2).cast("decimal(18,2)")
    if previous is not None:
        prev = previous.select("sales_order_id", F.col("total_amount").cast("decimal(18,2)").alias("_previous_total"))
        out = out.join(prev, "sales_order_id", "left")
        total = F.coalesce(fresh, F.col("_previous_total"))
    else:
        total = fresh
    return out.withColumn("total_amount", total).drop("_line_sum", "_previous_total")


# ---------------------------------------------------------------- dispatches and stock


def check_dispatches(dispatches_raw: DataFrame, orders: DataFrame, godowns: DataFrame) -> DataFrame:
    d = latest_version(dispatches_raw, ["dispatch_id"])
    d = d.join(_flagged(orders, "sales_order_id", "_order_ok"), "sales_order_id", "left").join(
        F.broadcast(_flagged(godowns, "godown_id", "_godown_ok")), "godown_id", "left"
    )
    dispatch_date = parse_date("dispatch_date")
    return d.select(
        "dispatch_id",
        "sales_order_id",
        "godown_id",
        dispatch_date.alias("dispatch_date"),
        clean_text("lr_number").alias("lr_number"),
        clean_text("transport_name").alias("transporter_name"),
        clean_text("dispatch_status").alias("dispatch_status"),
        F.lit(None).cast("bigint").alias("sales_order_item_id"),
        "loaded_at",
        first_failure(
            [
                ("invalid_dispatch_date", dispatch_date.isNotNull()),
                ("unknown_order", F.col("_order_ok")),
                ("unknown_godown", F.col("_godown_ok")),
            ]
        ).alias("_reason"),
    )


DISPATCH_COLUMNS = ["dispatch_id", "sales_order_id", "godown_id", "dispatch_date", "lr_number", "transporter_name", "dispatch_status"]
MOVEMENT_COLUMNS = ["movement_type", "product_id", "from_godown_id", "to_godown_id", "quantity", "reference_id", "movement_date"]


def outward_movements(dispatches: DataFrame, lines: DataFrame) -> DataFrame:
    """One OUTWARD row per dispatch and line of the same order, at the full line quantity
    even for a partial dispatch; the dispatch id is the reference."""
    d = dispatches.select("dispatch_id", "sales_order_id", "godown_id", "dispatch_date")
    li = lines.select("sales_order_id", "sales_order_item_id", "product_id", "quantity")
    return d.join(li, "sales_order_id").select(
        F.lit("OUTWARD").alias("movement_type"),
        "product_id",
        F.col("godown_id").alias("from_godown_id"),
        F.lit(None).cast("bigint").alias("to_godown_id"),
        "quantity",
        F.col("dispatch_id").alias("reference_id"),
        F.col("dispatch_date").alias("movement_date"),
        "sales_order_item_id",
    )


def check_inward(inward_raw: DataFrame, products: DataFrame, godowns: DataFrame, *more: str) -> DataFrame:
    r = latest_version(inward_raw, ["inward_id"])
    prods = F.broadcast(product_of_sku(products).toDF("_sku", "_product_id"))
    r = r.withColumn("_sku", clean_text("sku")).join(prods, "_sku", "left").join(
        F.broadcast(_flagged(godowns, "godown_id", "_godown_ok")), "godown_id", "left"
    )
    qty = parse_int("quantity")
    inward_date = parse_date("inward_date")
    return r.select(
        "inward_id",
        F.col("_product_id").alias("product_id"),
        "godown_id",
        qty.alias("quantity"),
        inward_date.alias("inward_date"),
        clean_text("inward_type").alias("inward_type"),
        "loaded_at",
        *more,
        first_failure(
            [
                ("unknown_sku", F.col("_product_id").isNotNull()),
                ("unknown_godown", F.col("_godown_ok")),
                ("invalid_inward_date", inward_date.isNotNull()),
                ("invalid_quantity", qty > 0),
            ]
        ).alias("_reason"),
    )


def inward_movements(checked_inward: DataFrame) -> DataFrame:
    """One INWARD row per accepted receipt, at its godown; the receipt id is the reference."""
    return checked_inward.where(F.col("_reason").isNull()).select(
        F.lit("INWARD").alias("movement_type"),
        "product_id",
        F.lit(None).cast("bigint").alias("from_godown_id"),
        F.col("godown_id").alias("to_godown_id"),
        "quantity",
        F.col("inward_id").alias("reference_id"),
        F.col("inward_date").alias("movement_date"),
        F.lit(None).cast("bigint").alias("sales_order_item_id"),
    )


def number_movements(movements: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Assign ``movement_id``: outward rows first, then inward, each in reference order."""
    kind = F.when(F.col("movement_type") == "OUTWARD", 0).when(F.col("movement_type") == "INWARD", 1).otherwise(2)
    block = kind.cast("bigint") * F.lit(1 << 44) + F.floor(F.col("reference_id") / block_size).cast("bigint")
    return assign_keys(
        movements,
        "movement_id",
        [kind, F.col("reference_id"), F.col("sales_order_item_id").asc_nulls_first(), F.col("product_id")],
        block=block,
    )


# ---------------------------------------------------------------- prices and schemes


def check_price_history(price_history_raw: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    prods = F.broadcast(product_of_sku(products).toDF("_sku", "_product_id"))
    p = one_per_key(price_history_raw, ["price_history_id"]).withColumn("_sku", clean_text("sku")).join(prods, "_sku", "left")
    d_from = parse_date("effective_from_date")
    d_to = parse_date("effective_to_date")
    price = parse_decimal("unit_price", 18, 2)
    return p.select(
        "price_history_id",
        F.col("_product_id").alias("product_id"),
        d_from.alias("effective_from_date"),
        d_to.alias("effective_to_date"),
        price.alias("unit_price"),
        clean_text("price_list_branch").alias("price_list_branch"),
        *more,
        first_failure(
            [
                ("unknown_sku", F.col("_product_id").isNotNull()),
                ("invalid_period_dates", d_from.isNotNull() & d_to.isNotNull()),
                ("invalid_unit_price", price.isNotNull()),
            ]
        ).alias("_reason"),
    )


PRICE_HISTORY_COLUMNS = ["price_history_id", "product_id", "effective_from_date", "effective_to_date", "unit_price", "price_list_branch"]


def check_schemes(schemes_raw: DataFrame) -> DataFrame:
    s = one_per_key(schemes_raw, ["scheme_id"])
    start = parse_date("start_date")
    end = parse_date("end_date")
    return s.select(
        "scheme_id",
        clean_text("scheme_name").alias("scheme_name"),
        clean_text("scheme_type").alias("scheme_type"),
        start.alias("start_date"),
        end.alias("end_date"),
        exact_flag("is_active").alias("is_active"),
        first_failure([("invalid_start_date", start.isNotNull()), ("invalid_end_date", end.isNotNull())]).alias("_reason"),
    )


def standard_slabs(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *slab) for i, slab in enumerate(STANDARD_SLABS)]
    return spark.createDataFrame(rows, SLAB_SCHEMA)


def _slab_literals() -> F.Column:
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("slab_order"),
                F.lit(name).alias("slab_name"),
                F.lit(lo).cast("decimal(18,2)").alias("min_turnover"),
                F.lit(hi).cast("decimal(18,2)").alias("max_turnover"),
                F.lit(kind).alias("benefit_type"),
                F.lit(value).cast("decimal(10,2)").alias("benefit_value"),
            )
            for i, (name, lo, hi, kind, value) in enumerate(STANDARD_SLABS)
        ]
    )


def scheme_slabs(schemes: DataFrame) -> DataFrame:
    """Every loaded scheme with each standard slab (expanded from a literal array, no
    join), numbered by scheme and slab order."""
    pairs = schemes.select("scheme_id", F.explode(_slab_literals()).alias("s")).select("scheme_id", "s.*")
    keyed = assign_keys(pairs, "scheme_slab_id", ["scheme_id", "slab_order"])
    return keyed.select("scheme_slab_id", "scheme_id", "slab_name", "min_turnover", "max_turnover", "benefit_type", "benefit_value")


def check_slabs(scheme_slabs_raw: DataFrame, schemes: DataFrame) -> DataFrame:
    """Delivered slabs with strictly parsed bounds and benefit, and ``_reason``. A blank upper bound
    means that there is none."""
    s = one_per_key(scheme_slabs_raw, ["scheme_slab_id"]).join(F.broadcast(_flagged(schemes, "scheme_id", "_known")), "scheme_id", "left")
    low, high, benefit = parse_decimal("min_turnover", 18, 2), parse_decimal("max_turnover", 18, 2), parse_decimal("benefit_value", 10, 2)
    reason = first_failure(
        [
            ("unknown_scheme", F.col("_known")),
            ("invalid_min_turnover", low.isNotNull()),
            ("invalid_max_turnover", high.isNotNull() | clean_text("max_turnover").isNull()),
            ("invalid_benefit_value", benefit.isNotNull()),
        ]
    )
    return s.select(
        "scheme_slab_id", "scheme_id", clean_text("slab_name").alias("slab_name"), low.alias("min_turnover"), high.alias("max_turnover"),
        clean_text("benefit_type").alias("benefit_type"), benefit.alias("benefit_value"), reason.alias("_reason"),
    )


SLAB_COLUMNS = ["scheme_slab_id", "scheme_id", "slab_name", "min_turnover", "max_turnover", "benefit_type", "benefit_value"]


def check_price_lists(headers_raw: DataFrame, branches: DataFrame) -> DataFrame:
    """Price-list headers with a valid date, and ``_reason``; those without one are dropped."""
    h = one_per_key(headers_raw, ["price_list_id"]).join(F.broadcast(_flagged(branches, "branch_id", "_known")), "branch_id", "left")
    status = clean_text("status")
    reason = first_failure([("unknown_branch", F.col("_known")), ("blank_status", status.isNotNull())])
    dated = h.select("price_list_id", parse_date("price_list_date").alias("price_list_date"), "branch_id", status.alias("status"), reason.alias("_reason"))
    return dated.where(F.col("price_list_date").isNotNull())


def check_payments(payments_raw: DataFrame, orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Current payments with parsed date and amount, and ``_reason``."""
    p = latest_version(payments_raw, ["payment_id"]).join(_flagged(orders, "sales_order_id", "_order_ok"), "sales_order_id", "left")
    p = p.join(_flagged(distributors, "distributor_id", "_dist_ok"), "distributor_id", "left")
    paid_on, amount = parse_date("payment_date"), parse_decimal("amount_paid", 18, 2)
    reason = first_failure(
        [
            ("unknown_order", F.col("_order_ok")),
            ("unknown_distributor", F.col("_dist_ok")),
            ("invalid_payment_date", paid_on.isNotNull()),
            ("invalid_amount", amount > 0),
        ]
    )
    return p.select(
        "payment_id", "sales_order_id", "distributor_id", paid_on.alias("payment_date"), amount.alias("amount_paid"),
        clean_text("payment_mode").alias("payment_mode"), clean_text("reference_number").alias("reference_number"), reason.alias("_reason"),
    )


PAYMENT_COLUMNS = ["payment_id", "sales_order_id", "distributor_id", "payment_date", "amount_paid", "payment_mode", "reference_number"]


# ---------------------------------------------------------------- the layer


# Core tables of bounded size (organisation, products, distributors). Every report and
# check reads them, so each is computed once and kept (memory, spilling to disk); a lost
# block is recomputed from its lineage.
PERSISTED_CORE = frozenset({"branches", "regions", "sales_heads", "godowns", "categories", "delivered_products", "products", "distributors"})

# Core transaction tables that many jobs of one session read. They grow with the data, so
# keeping them is a choice of the session (``keep_facts``), spilling to executor disk.
KEPT_CORE_FACTS = frozenset({"orders", "lines", "movements"})


@dataclass
class CoreLayer:
    """The core tables derived from one set of raw deliveries, built lazily."""

    raw: RawTables
    brand: str = DEFAULT_BRAND
    persist_masters: bool = True
    keep_facts: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def _get(self, name, build):
        if name not in self._memo:
            df = build()
            if (self.persist_masters and name in PERSISTED_CORE) or (self.keep_facts and name in KEPT_CORE_FACTS):
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._memo[name] = df
        return self._memo[name]

    def masters_only(self) -> CoreLayer:
        """The same layer, with all but the kept masters planned anew."""
        return replace(self, _memo={name: df for name, df in self._memo.items() if name in PERSISTED_CORE})

    def reading(self, **stored: DataFrame) -> CoreLayer:
        """The same layer with these tables read from where they are stored."""
        return replace(self, _memo={**self._memo, **stored})

    def release(self) -> None:
        """Drop the kept master tables of this layer."""
        for name, df in self._memo.items():
            if name in PERSISTED_CORE or name in KEPT_CORE_FACTS:
                df.unpersist()
        self._memo.clear()

    # organisation
    @property
    def branches(self) -> DataFrame:
        return self._get("branches", lambda: load_branches(self.raw.branches_raw))

    @property
    def regions(self) -> DataFrame:
        return self._get("regions", lambda: load_regions(self.branches))

    @property
    def sales_heads(self) -> DataFrame:
        return self._get("sales_heads", lambda: load_sales_heads(self.raw.sales_heads_raw, self.branches))

    @property
    def godowns(self) -> DataFrame:
        return self._get("godowns", lambda: load_godowns(self.raw.godowns_raw))

    # products
    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: load_categories(self.raw.product_categories_raw))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: load_products(self.raw.products_raw, self.categories, self.brand))

    @property
    def rejected_products(self) -> DataFrame:
        return self._get("rejected_products", lambda: rejected_products(self.raw.products_raw, self.categories))

    # distributors
    @property
    def current_distributors(self) -> DataFrame:
        return self._get("current_distributors", lambda: current_distributors(self.raw.distributors_raw))

    @property
    def checked_distributors(self) -> DataFrame:
        return self._get("checked_distributors", lambda: check_distributors(self.current_distributors, self.branches))

    @property
    def distributors(self) -> DataFrame:
        return self._get("distributors", lambda: load_distributors(self.checked_distributors, self.regions))

    @property
    def assignments(self) -> DataFrame:
        def build():
            a = load_assignments(self.current_distributors, self.distributors, self.sales_heads)
            block = F.floor(F.col("distributor_id") / (1 << 16)).cast("bigint")
            return assign_keys(a, "assignment_id", ["distributor_id", "sales_head_id"], block=block)

        return self._get("assignments", build)

    # orders
    @property
    def checked_orders(self) -> DataFrame:
        return self._get("checked_orders", lambda: check_orders(self.raw.sales_orders_raw, self.distributors, self.sales_heads))

    @property
    def orders_untotalled(self) -> DataFrame:
        return self._get(
            "orders_untotalled", lambda: self.checked_orders.where(F.col("_reason").isNull()).select(*ORDER_COLUMNS)
        )

    @property
    def current_lines(self) -> DataFrame:
        return self._get("current_lines", lambda: current_lines(self.raw.sales_order_items_raw, self.products))

    @property
    def checked_lines(self) -> DataFrame:
        return self._get("checked_lines", lambda: check_lines(self.current_lines, self.orders_untotalled))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: self.checked_lines.where(F.col("_reason").isNull()).select(*LINE_COLUMNS))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: refresh_order_totals(self.orders_untotalled, self.lines))

    # dispatches and stock
    @property
    def checked_dispatches(self) -> DataFrame:
        return self._get(
            "checked_dispatches",
            lambda: check_dispatches(self.raw.dispatches_raw, self.orders_untotalled, self.godowns),
        )

    @property
    def dispatches(self) -> DataFrame:
        return self._get("dispatches", lambda: self.checked_dispatches.where(F.col("_reason").isNull()).select(*DISPATCH_COLUMNS))

    @property
    def checked_inward(self) -> DataFrame:
        return self._get("checked_inward", lambda: check_inward(self.raw.stock_inward_raw, self.products, self.godowns))

    @property
    def movements(self) -> DataFrame:
        """The stock ledger: outward rows, then inward rows (``sales_order_item_id`` is kept
        as an internal tie-breaker for numbering)."""
        return self._get(
            "movements",
            lambda: outward_movements(self.dispatches, self.lines).unionByName(inward_movements(self.checked_inward)),
        )

    # prices and schemes
    @property
    def checked_price_history(self) -> DataFrame:
        return self._get("checked_price_history", lambda: check_price_history(self.raw.price_history_raw, self.products))

    @property
    def price_history(self) -> DataFrame:
        return self._get(
            "price_history",
            lambda: self.checked_price_history.where(F.col("_reason").isNull()).select(*PRICE_HISTORY_COLUMNS),
        )

    @property
    def checked_schemes(self) -> DataFrame:
        return self._get("checked_schemes", lambda: check_schemes(self.raw.schemes_raw))

    @property
    def schemes(self) -> DataFrame:
        return self._get("schemes", lambda: self.checked_schemes.where(F.col("_reason").isNull()).drop("_reason"))

    @property
    def slabs(self) -> DataFrame:
        return self._get("slabs", lambda: scheme_slabs(self.schemes))

    @property
    def checked_slabs(self) -> DataFrame:
        return self._get("checked_slabs", lambda: check_slabs(self.raw.scheme_slabs_raw, self.schemes))

    @property
    def delivered_slabs(self) -> DataFrame:
        return self._get("delivered_slabs", lambda: self.checked_slabs.where(F.col("_reason").isNull()).select(*SLAB_COLUMNS))

    @property
    def checked_price_lists(self) -> DataFrame:
        return self._get("checked_price_lists", lambda: check_price_lists(self.raw.price_list_headers_raw, self.branches))

    # payments
    @property
    def checked_payments(self) -> DataFrame:
        return self._get("checked_payments", lambda: check_payments(self.raw.payments_raw, self.orders_untotalled, self.distributors))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: self.checked_payments.where(F.col("_reason").isNull()).select(*PAYMENT_COLUMNS))

    # rejected rows of every loader, with a reason
    @property
    def quarantine(self) -> DataFrame:
        def build():
            parts = [
                rejects(self.rejected_products, "products_raw", "product_id"),
                rejects(self.checked_distributors, "distributors_raw", "distributor_id"),
                rejects(self.checked_orders, "sales_orders_raw", "sales_order_id"),
                rejects(self.checked_lines, "sales_order_items_raw", "sales_order_item_id"),
                rejects(self.checked_dispatches, "dispatches_raw", "dispatch_id"),
                rejects(self.checked_inward, "stock_inward_raw", "inward_id"),
                rejects(self.checked_price_history, "price_history_raw", "price_history_id"),
                rejects(self.checked_schemes, "schemes_raw", "scheme_id"),
            ]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out

        return self._get("quarantine", build)
