"""Connected components of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach, as (node, root).

    In each round a node takes the smallest root among its own and its neighbours', then its
    root's root, so long chains shrink quickly. It ends when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = stored(roots.join(near, "node").select("node", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved")), "roots")
        jumps = nearer.select(F.col("node").alias("root"), F.col("root").alias("further"))
        jumped = stored(nearer.join(jumps, "root").select("node", F.least("root", "further").alias("root"), (F.col("moved") | (F.col("further") < F.col("root"))).alias("moved")), "roots")
        roots = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return roots
