"""A core layer that keeps every rule of its schema, whatever was delivered.

The plain loads accept some rows that break a rule of the core schema: a product delivered under
two SKUs, a discount of 101 percent. Here such rows are set aside, and so is what refers to them, until no
rule is broken. Each is quarantined with the rule it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.operators.quarantine import first_failure
from stockstar.plans import core as plans
from stockstar.plans.core import CoreLayer

REPEATED_SKU, REPEATED_ID, UNSTORED_PRODUCT, DISCOUNT_RANGE = RULES = ("repeated_sku", "repeated_product_id", "unstored_product", "discount_out_of_range")


def judge_products(products: DataFrame) -> DataFrame:
    """``products`` with ``_reason``. Of a SKU's products the one with the lowest id stays, then of an id's
    products the one with the lowest SKU. Rows alike in both are told apart by their other columns."""
    row = F.struct("product_id", "sku", *[c for c in products.columns if c not in ("product_id", "sku")])
    best = products.groupBy("sku").agg(F.min(row).alias("_row"))
    # Each row of ``best`` has another SKU, so the least row of an id is the one with its lowest SKU.
    last = best.groupBy(F.col("_row.product_id").alias("_id")).agg(F.min("_row").alias("_last"))
    judged = products.join(F.broadcast(best), "sku").join(F.broadcast(last), F.col("_row.product_id") == F.col("_id"))
    reason = first_failure([(REPEATED_SKU, row == F.col("_row")), (REPEATED_ID, row == F.col("_last"))])
    return judged.select(*products.columns, reason.alias("_reason"))


@dataclass
class ValidCoreLayer(CoreLayer):
    """Core tables without the rows that break a rule. What the plain loads reject keeps its reason."""

    @property
    def delivered_products(self) -> DataFrame:
        return self._get("delivered_products", lambda: plans.load_products(self.raw.products_raw, self.categories, self.brand))

    @property
    def judged_products(self) -> DataFrame:
        return self._get("judged_products", lambda: judge_products(self.delivered_products))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: self.judged_products.where(F.col("_reason").isNull()).drop("_reason"))

    @property
    def rejected_products(self) -> DataFrame:
        def build():
            broken = self.judged_products.where(F.col("_reason").isNotNull()).select("category_name", "product_id", "sku", "_reason")
            return plans.rejected_products(self.raw.products_raw, self.categories).select(*broken.columns).unionByName(broken)

        return self._get("rejected_products", build)

    def _set_aside(self, checked: DataFrame, sku: Column, *rules: tuple[str, Column]) -> DataFrame:
        """``checked`` with a reason for accepted rows that break a rule or whose product isn't stored."""
        stored = self.products.select(F.col("sku").alias("_stored_sku"), F.lit(True).alias("_stored"))
        checked = checked.join(F.broadcast(stored), sku == F.col("_stored_sku"), "left")
        reason = F.coalesce("_reason", first_failure([(UNSTORED_PRODUCT, F.col("_stored")), *rules]))
        return checked.withColumn("_reason", reason).drop("_stored_sku", "_stored")

    @property
    def current_lines(self) -> DataFrame:
        return self._get("current_lines", lambda: plans.current_lines(self.raw.sales_order_items_raw, self.delivered_products))

    @property
    def checked_lines(self) -> DataFrame:
        def build():
            checked = plans.check_lines(self.current_lines, self.orders_untotalled, "_sku")
            return self._set_aside(checked, F.col("_sku"), (DISCOUNT_RANGE, F.col("discount_percent").between(0, 100))).drop("_sku")

        return self._get("checked_lines", build)

    @property
    def checked_inward(self) -> DataFrame:
        def build():
            checked = plans.check_inward(self.raw.stock_inward_raw, self.delivered_products, self.godowns, "_sku")
            return self._set_aside(checked, F.col("_sku")).drop("_sku")

        return self._get("checked_inward", build)

    @property
    def checked_price_history(self) -> DataFrame:
        def build():
            checked = plans.check_price_history(self.raw.price_history_raw, self.delivered_products, "_sku")
            return self._set_aside(checked, F.col("_sku")).drop("_sku")

        return self._get("checked_price_history", build)
