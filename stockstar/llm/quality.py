"""Quality rules whose limits follow the data.

Each document gets a few measures. For each language and source, mergeable quantile sketches
of these measures are gathered in one pass. A limit lies beyond an upper quantile of the group, by a multiple of
that quantile's distance from the median. It so moves with what is usual in that language and source and with how much
its texts differ, and a document is dropped only when it is far from its peers. Few documents say little about
what is usual, so a group's limits are blended with its language's, and these with the whole corpus's: the more
documents a group has, the more its own limits count. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import WORD, stored, text_of

SKETCH_K = 800  # quantiles are exact up to this many documents, and within 0.4 % beyond
EVEN_TAIL = 4  # documents beyond the quantile with which own limits count as much as the wider group's

# measure: (expression, quantile, reach beyond it in distances from the median, least reach, whether low values fail too).
# The least reach counts where nearly all texts agree, as in sources without any symbols. The quantile lies below the share
# of junk that a measure must withstand; repeats are so rare that only the highest ones tell sources apart.
RULES = {
    "symbol_share": ("n_symbols / word_chars", 0.8, 3.0, 0.03, False),
    "word_length": ("word_chars / n_words", 0.8, 8.0, 1.2, True),
    "dup_line_share": ("n_dup_lines / n_lines", 0.99, 1.5, 0.1, False),
    "repeat_share": ("n_repeat_words / n_words", 0.99, 3.0, 0.1, False),
}


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with n_words, word_chars, n_symbols, n_lines, n_dup_lines
    and n_repeat_words (words inside three-word windows that the text has more than once)."""
    text = text_of(text_col)
    out = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
    }).drop(text_col)
    hashes = F.transform("_words", lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at")))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The last two places begin no window of three words.
        "_windows": F.array_sort(F.slice(hashes, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))),
    }).drop("_words", "_lines")
    same = lambda x, i: (x["h"] == F.get("_windows", i - 1)["h"]) | (x["h"] == F.get("_windows", i + 1)["h"])
    out = out.withColumn("_repeats", F.array_sort(F.transform(F.filter("_windows", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))).drop("_windows")
    covered = F.transform("_repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(3))))
    return out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).drop("_repeats")


def _blended(own: Column, wider: Column | None, tail: Column) -> Column:
    """A limit between that of a group and that of the wider group, if there is one. ``tail`` is the number of
    documents beyond the quantile. The weight rises steeply: one of ten documents can be bad by chance, ten of a
    hundred hardly."""
    return own if wider is None else wider + F.coalesce((own - wider) / (1 + F.pow(EVEN_TAIL / F.nullif(tail, F.lit(0.0)), F.lit(3))), F.lit(0.0))


def limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of every rule for each language and source."""
    rules = list(RULES)
    sketches = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in rules])
    sketches = stored(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in rules]
    by_lang, overall = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)
    wide = sketches.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(overall.alias("a")))
    out = []
    for rule, (_, quantile, reach, least, low_too) in RULES.items():
        high = low = None
        for level in ("a", "l", "s"):  # from the whole corpus to the group
            sketch = F.col(f"{level}.{rule}")
            n = F.kll_sketch_get_n_double(sketch)
            # A group without a single value has an empty sketch, which has no quantiles.
            at = lambda q, s=sketch, n=n: F.when(n > 0, F.kll_sketch_get_quantile_double(s, F.lit(q)))
            above = F.greatest(reach * (at(quantile) - at(0.5)), F.lit(least))
            below = F.greatest(reach * (at(0.5) - at(1 - quantile)), F.lit(least))
            tail = n * (1 - quantile)
            high, low = _blended(at(quantile) + above, high, tail), _blended(at(1 - quantile) - below, low, tail)
        out += [high.alias(f"{rule}_max"), (low if low_too else F.lit(None).cast("double")).alias(f"{rule}_min")]
    return wide.select("s.lang", "s.source", *out)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for each document.

    base_failed marks documents of under 50 words or of which over half the words lie in
    repeated three-word windows. kept is false for these and for documents outside a limit of
    their language and source. A NULL text has no words and fails. NULL as language or source
    is a group of its own. Repeated rows are judged alike. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col("lang").cast("string"), F.col("source").cast("string"))
    measured = text_measures(rows).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    # Documents that fail anyway say nothing about what is usual among the others.
    shares = {r: F.when(~F.col("base_failed"), F.expr(f"try_divide({e.replace(' / ', ', ')})")) for r, (e, *_) in RULES.items()}
    measured = stored(measured.withColumns(shares), "quality-measures")
    bounds = stored(limits(measured), "quality-limits")
    joined = measured.alias("m").join(bounds.alias("b"), F.col("m.lang").eqNullSafe(F.col("b.lang")) & F.col("m.source").eqNullSafe(F.col("b.source")))
    outside = F.lit(False)
    for r in RULES:
        outside = outside | F.coalesce((F.col(r) > F.col(f"{r}_max")) | (F.col(r) < F.col(f"{r}_min")), F.lit(False)) if RULES[r][-1] else outside | F.coalesce(F.col(r) > F.col(f"{r}_max"), F.lit(False))
    kept = ~F.col("base_failed") & ~outside
    return joined.select(F.col("doc_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), *RULES)
