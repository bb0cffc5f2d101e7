"""Declared schemas of the raw deliveries and a reader that enforces them.

Every staged table keeps its rows and values exactly as delivered. Ids are ``bigint`` and
``loaded_at`` (when a row landed) is a timestamp; every other business field is text. A
column missing from a delivery reads as NULL; an unexpected column rejects the delivery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A delivery carries columns that its declared schema does not have."""


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        type_ = {"bigint": T.LongType(), "string": T.StringType(), "timestamp": T.TimestampNTZType()}[type_name]
        fields.append(T.StructField(name, type_, True))
    return T.StructType(fields)


# The twelve raw tables in delivery column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "branches_raw": _schema(
        "branch_id bigint, branch_name string, city string, state string, region string, "
        "is_head_branch string, is_active string"
    ),
    "godowns_raw": _schema(
        "godown_id bigint, branch_id bigint, godown_name string, city string, state string, "
        "is_main_godown string, is_active string"
    ),
    "sales_heads_raw": _schema(
        "sales_head_id bigint, sales_head_name string, home_branch_id bigint, region string, is_active string"
    ),
    "product_categories_raw": _schema("category_id bigint, category_name string, is_active string"),
    "products_raw": _schema(
        "product_id bigint, sku string, category_id bigint, category_name string, model_number string, "
        "specification string, package_qty string, base_price string, price_list_date string, "
        "price_list_branch string, is_active string, status string"
    ),
    "price_history_raw": _schema(
        "price_history_id bigint, product_id bigint, sku string, effective_from_date string, "
        "effective_to_date string, unit_price string, price_list_branch string"
    ),
    "schemes_raw": _schema(
        "scheme_id bigint, scheme_name string, scheme_type string, start_date string, end_date string, "
        "is_active string"
    ),
    "distributors_raw": _schema(
        "distributor_id bigint, distributor_name string, city string, state string, region_branch_id bigint, "
        "assigned_sales_head_id bigint, credit_limit string, activity_tier string, is_active string, "
        "loaded_at timestamp"
    ),
    "sales_orders_raw": _schema(
        "sales_order_id bigint, order_number string, order_date string, distributor_id bigint, "
        "sales_branch_id bigint, sales_head_id bigint, fulfillment_godown_id bigint, scheme_id bigint, "
        "order_status string, is_cross_region_sale string, created_source string, loaded_at timestamp"
    ),
    "sales_order_items_raw": _schema(
        "sales_order_item_id bigint, sales_order_id bigint, product_id bigint, sku string, quantity string, "
        "unit_price string, discount_percent string, line_total string, is_pre_order string, "
        "expected_stock_arrival_date string, loaded_at timestamp"
    ),
    "dispatches_raw": _schema(
        "dispatch_id bigint, sales_order_id bigint, godown_id bigint, transport_name string, lr_number string, "
        "bilty_number string, dispatch_date string, dispatch_status string, "
        "received_confirmation_status string, loaded_at timestamp"
    ),
    "stock_inward_raw": _schema(
        "inward_id bigint, product_id bigint, sku string, godown_id bigint, quantity string, "
        "inward_date string, inward_type string, loaded_at timestamp"
    ),
}

# Deliveries that came to the sources later; they are loaded on their own.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "payments_raw": _schema(
        "payment_id bigint, sales_order_id bigint, distributor_id bigint, payment_date string, amount_paid string, "
        "payment_mode string, reference_number string, loaded_at timestamp"
    ),
    "scheme_slabs_raw": _schema(
        "scheme_slab_id bigint, scheme_id bigint, slab_name string, min_turnover string, max_turnover string, "
        "benefit_type string, benefit_value string"
    ),
    "price_list_headers_raw": _schema(
        "price_list_id bigint, price_list_date string, branch_id bigint, branch_name string, status string"
    ),
}

# The first column of each raw table is its delivered id.
RAW_ID = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Raw tables that carry a product SKU.
SKU_TABLES = ("products_raw", "price_history_raw", "sales_order_items_raw", "stock_inward_raw")


def conform_delivery(df: DataFrame, name: str) -> DataFrame:
    """Project a delivery onto its declared schema without changing any value.

    Raises ``SchemaMismatch`` for a column the schema does not declare. A declared
    column absent from the delivery becomes NULL of its declared type.
    """
    schema = (RAW_SCHEMAS | OTHER_SCHEMAS)[name]
    declared = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in declared]
    if extra:
        raise SchemaMismatch(f"{name}: unexpected columns {extra}")
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            src = df[f.name]
            cols.append(src if df.schema[f.name].dataType == f.dataType else src.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<base_dir>/<name>.parquet``) under its declared schema."""
    return conform_delivery(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"), name)


@dataclass
class RawTables:
    """The raw deliveries of one folder, read lazily and once per instance."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS | OTHER_SCHEMAS:
            raise AttributeError(name)
        return self[name]
