"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to give every document a rate (how
often it is taken, at most MAX_COPIES) that meet the targets, entropy balancing takes the one
closest to taking each document once. Its rates are exponentially tilted by the document's
size, ``min(MAX_COPIES, exp(tilt * size))``, with one tilt for each source. Newton iterations
on the convex dual find the tilts.

Documents of one source and size have the same rate, so the iterations run on the counts of
documents for each source and size, and so does the rounding of rates into whole copies. Only
DataFrame operations are used, and only counts and single sums come to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockstar.llm.common import WORD, numbered, stored, text_of

MAX_COPIES = 3
TOLERANCE = 1e-6
MAX_ITERATIONS = 60
SPREAD = 1024  # documents of one source and size are ranked in so many parts


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources by weight. ``sources`` has key, source_size and weight.
    No target is above ``max_copies`` times its source's size; what a full source can't take
    goes to the others by weight. Returns the columns of ``sources`` and target."""
    cap = F.col("source_size") * F.lit(float(max_copies))
    full = F.lit(False)
    while True:
        state = sources.withColumn("full", full)
        open_weight, left, total = state.agg(
            F.sum(F.when(~F.col("full"), F.col("weight").cast("double"))), F.sum("source_size") - F.coalesce(F.sum(F.when(F.col("full"), cap)), F.lit(0.0)), F.sum("source_size")
        ).first()
        if not total or not open_weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.lit(0.0)))
        share = F.col("weight") * F.lit(float(left)) / F.lit(float(open_weight))
        if state.where(~F.col("full") & (share > cap)).isEmpty():
            return sources.withColumn("target", F.when(full, cap).otherwise(share))
        # The level share / weight only rises, so a source that is full stays full.
        full = share > cap


def _tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """The tilt of each source, found by Newton steps kept inside a shrinking bracket."""
    mean = F.col("source_size") / F.col("n_docs")
    state = sources.where("target > 0 and source_size > 0").select(
        "key", "target", mean.alias("mean"), (F.col("target") >= F.col("source_size") * (max_copies - 1e-9)).alias("full"),
        F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("miss"),
    )
    state = stored(state, "tilts")
    for _ in range(MAX_ITERATIONS):
        x = F.col("size") / F.col("mean")
        tilted = F.exp(F.least(F.col("tilt") * x, F.lit(50.0)))
        words = F.col("n") * F.col("size")
        sums = cells.join(state.select("key", "mean", "tilt"), "key").groupBy("key").agg(
            F.sum(words * F.least(F.lit(float(max_copies)), tilted)).alias("taken"),
            F.sum(F.when(tilted < max_copies, words * x * tilted).otherwise(0.0)).alias("slope"),
        )
        moved = state.join(sums, "key")
        low = F.when(F.col("taken") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        gap = F.log(F.col("taken") / F.col("target"))
        moved = moved.withColumns({"low": low, "high": high, "miss": F.when(F.col("full"), 0.0).otherwise(F.abs(gap)), "step": F.expr("try_divide(taken, slope)") * gap})
        newton = F.col("tilt") - F.greatest(F.lit(-8.0), F.least(F.lit(8.0), F.coalesce("step", F.signum(gap) * 8)))
        inside = (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf"))))
        tilt = F.when(inside, newton).otherwise((F.coalesce("low", F.col("high") - 8) + F.coalesce("high", F.col("low") + 8)) / 2)
        state = stored(moved.select("key", "target", "mean", "full", F.when(F.col("miss") <= TOLERANCE, F.col("tilt")).otherwise(tilt).alias("tilt"), "low", "high", "miss"), "tilts")
        if state.where(F.col("miss") > TOLERANCE).isEmpty():
            break
    return state


def _copies(cells: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for each source and size: rates are rounded along the sizes, largest first,
    so that errors cancel. Single copies then close the gap to the target."""
    rate = F.when(F.col("full"), F.lit(float(max_copies))).otherwise(F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0)))))
    so_far = F.sum(F.col("n") * rate).over(Window.partitionBy("key").orderBy(F.desc("size")))
    rated = cells.join(tilts, "key").withColumn("so_far", F.round(so_far).cast("long"))
    before = F.coalesce(F.lag("so_far").over(Window.partitionBy("key").orderBy(F.desc("size"))), F.lit(0))
    cells = stored(rated.select("key", "size", "n", "target", (F.col("so_far") - before).alias("copies")), "copies")
    for _ in range(4):
        gaps = cells.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        joined = cells.join(gaps, "key")
        sign = F.signum("gap")
        fits = F.when(sign > 0, F.col("copies") < max_copies * F.col("n")).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("gap") - F.col("size"))
        best = joined.where(fits & (left < F.abs("gap"))).groupBy("key").agg(F.min(F.struct(left.alias("left"), "size", sign.cast("long").alias("sign"))).alias("best"))
        best = stored(best.select("key", "best.size", "best.sign"), "copy-changes")
        if best.isEmpty():
            break
        cells = stored(cells.join(best, ["key", "size"], "left").withColumn("copies", F.col("copies") + F.coalesce("sign", F.lit(0))).drop("sign"), "copies")
    return cells


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each document is taken so that sources reach their share of all words.

    ``weights`` has source and weight. Without it, sources weigh 1, 2, 3, 1, ... in the order of
    their names, NULL last. Returns doc_id, size (words), source_size, target, copies and taken
    (copies * size), one row for each row of ``docs``. Texts without words are never taken.
    NULL is a source of its own. Runs over the same rows agree; documents of one source
    and size are told apart by a hash of their id. Other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    sizes = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    sizes = stored(sizes.withColumn("part", part), "sizes")
    parts = stored(sizes.groupBy("key", "size", "part").agg(F.count("*").alias("n")), "size-parts")
    cells = stored(parts.groupBy("key", "size").agg(F.sum("n").alias("n")), "size-counts")
    sources = stored(cells.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n_docs")), "sources")
    if weights is None:
        sources = numbered(sources, [F.when(F.col("key") != "", F.col("key"))], "place").withColumn("weight", F.col("place") % 3 + 1).drop("place")
    else:
        weighed = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"), "weight").groupBy("key").agg(F.max("weight").alias("weight"))
        sources = sources.join(weighed, "key", "left").fillna(0, ["weight"])
    sources = stored(source_targets(stored(sources, "weighed-sources"), max_copies), "source-targets")
    copies = _copies(cells.where("size > 0"), _tilts(cells.where("size > 0"), sources, max_copies), max_copies)

    # The first documents of a source and size, in the order of part and hash, get a copy more.
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    shares = copies.select("key", "size", F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("extra"))
    shares = parts.join(shares, ["key", "size"], "left").join(sources.select("key", "source_size", "target"), "key")
    shares = stored(shares, "shares")
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    taken = sizes.withColumn("rank", rank).join(shares, ["key", "size", "part"])
    n = F.coalesce(F.col("each") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long"), F.lit(0)).cast("long")
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", n.alias("copies"), (n * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs``, all columns, with each row as often as the mix takes it (see ``mix``). Rows that share
    an id are all taken as often as the most taken of them."""
    copies = mix(docs, weights, id_col, text_col, source_col, max_copies).where("copies > 0")
    copies = stored(copies.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").cast("int").alias("_copies")), "mix-copies")
    taken = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_id", "_copies", "_copy")
