"""A join that deals the rows of each key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(large: DataFrame, small: DataFrame, key: str, by: str, how: str = "inner", parts: int = 16) -> DataFrame:
    """``large`` joined with ``small`` on ``key``, whose rows are dealt over ``parts`` tasks by a hash of ``by``.

    A key that half of ``large`` shares then fills no single task, in this join or in one that follows on the same key.
    Each row of ``small`` is repeated ``parts`` times, so ``small`` should be far smaller than ``large``. ``how`` is inner or
    left. Rows without a key match nothing.
    """
    dealt = large.withColumn("_part", F.pmod(F.hash(by), F.lit(parts)))
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
