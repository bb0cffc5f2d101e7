"""Competition ranks within a period, as every report uses them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rank_desc(partition_by: Sequence[str], measure: str) -> Column:
    """RANK() within ``partition_by`` by ``measure`` descending: ties share a rank and
    leave a gap (1, 1, 3); NULL measures rank last. The rank is never tie-broken.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    return F.rank().over(w).cast("int")
