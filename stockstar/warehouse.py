"""One handle on every layer built from a folder of raw deliveries."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from stockstar.plans.core import CoreLayer
from stockstar.plans.star import CALENDAR_END, CALENDAR_START, StarLayer
from stockstar.sources.staging import RawTables


# Session setting: "true" keeps the core transaction tables and the star's fact rows once
# computed (memory, spilling to executor disk) so that later jobs of the session reuse
# them. They grow with the data, so this suits small deliveries and interactive work only.
KEEP_FACTS_CONF = "spark.stockstar.keepFacts"


@dataclass
class Warehouse:
    """Raw, core and star layers over ``base_dir``, each a lazy DataFrame plan."""

    spark: SparkSession
    base_dir: str
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
    raw: RawTables = field(init=False)
    core: CoreLayer = field(init=False)
    star: StarLayer = field(init=False)

    def __post_init__(self):
        keep = self.spark.conf.get(KEEP_FACTS_CONF, "false").strip().lower() == "true"
        self.raw = RawTables(self.spark, self.base_dir)
        self.core = CoreLayer(self.raw, keep_facts=keep)
        self.star = StarLayer(self.core, self.calendar_start, self.calendar_end, keep_facts=keep)
