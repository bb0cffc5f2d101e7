"""Language-model scores from a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of a vocabulary, which a
forward recursion in log space gives without listing them. The vocabulary's own scores weight the
pieces: a BPE file ranks them by frequency, and the weight of rank r is 1 / (r + 2.7), as in Zipf's
law. Words of the training texts add one more arc to the lattice, the whole word, weighted by its
count; the pieces get as much weight as there are distinct words (Witten-Bell).

Counts cover all training texts. The most frequent words are few and go to every task; all other
words meet their counts in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import stored
from stockstar.llm.pieces import SPACE, Remembered, Vocabulary, load_vocabulary

END = b""  # the token that ends every text
MAX_FREQUENT = 150_000
FLUSH = 400_000  # distinct words that a task counts before it passes them on
BYTES_SHARE, END_SHARE = 0.01, 0.001


class Lattice:
    """Log probabilities of words under the pieces alone."""

    def __init__(self, vocabulary: Vocabulary):
        weights = {p: 1 / (rank + 2.7) for p, rank in vocabulary.ranks.items()}
        total = math.log(sum(weights.values()) / (1 - BYTES_SHARE - END_SHARE))
        self.weights = {p: math.log(w) - total for p, w in weights.items()}
        self.longest = max(map(len, weights))
        self.byte = math.log(BYTES_SHARE / 256)

    def log_probability(self, word: bytes) -> float:
        if word == END:
            return math.log(END_SHARE)
        text = SPACE + word.decode("utf-8", "replace")
        weight, longest, exp = self.weights.get, self.longest, math.exp
        forward = [0.0]
        for end in range(1, len(text) + 1):
            arcs = [forward[begin] + w for begin in range(max(0, end - longest), end) if (w := weight(text[begin:end])) is not None]
            if not arcs or text[end - 1] not in self.weights:
                arcs.append(forward[-1] + self.byte * len(text[end - 1].encode("utf-8", "replace")))
            most = max(arcs)
            forward.append(most + math.log(sum([exp(a - most) for a in arcs])) if len(arcs) > 1 else most)
        return forward[-1]


def _word_counts(texts: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                counts.update(text.as_py().lower().split())
                counts[END] += 1
                if len(counts) > FLUSH:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _with_lattice(words: DataFrame, vocabulary) -> DataFrame:
    """``words`` with the log probability that the pieces give to each word."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(Lattice(vocabulary.value).log_probability)
        for batch in batches:
            values = pa.array([known[w] for w in batch.column("word").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "lattice"])

    return words.mapInArrow(weighed, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in words.schema)}, lattice double")


def _log10s(count: Column, lattice: Column, total: int, distinct: int) -> tuple[Column, Column]:
    """Base 10 logarithms of a token's add-one probability and of the model's."""
    pieces = float(max(distinct, 1))
    seen = F.log10((count + pieces * F.exp(lattice)) / (total + pieces))
    unseen = lattice / math.log(10) + math.log10(pieces / (total + pieces))
    return F.log10((count + 1.0) / (total + distinct + 1.0)), F.when(count > 0, seen).otherwise(unseen)


def score_texts(docs: DataFrame, held_out: Column, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``held_out`` is not true.

    Tokens are words cut at ASCII white space, A-Z in lower case, and one end for each text. Returns the
    id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one word
    model), score and lattice_score (the pieces alone), all base 10 logarithms of the text's
    probability. NULL and empty texts are just the end. Without training texts only the pieces
    count. Repeated rows are scored alike. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(model_path))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))

    counts = stored(_with_lattice(_word_counts(texts.where("not held_out")), vocabulary), "word-counts")
    levels = counts.groupBy(F.floor(F.log2("count")).alias("level")).agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    total, distinct = sum(r["tokens"] for r in levels), sum(r["words"] for r in levels)
    least, words = None, 0
    for r in levels:
        if (words := words + r["words"]) > MAX_FREQUENT:
            break
        least = 2 ** r["level"]
    base, model = _log10s(F.col("count"), F.col("lattice"), total, distinct)
    frequent = counts.where(F.col("count") >= least).select("word", base.alias("base"), model.alias("model"), "lattice").toArrow() if least else None
    place = {w: i for i, w in enumerate(frequent["word"].to_pylist())} if least else {}
    values = np.array([frequent[c].to_numpy() for c in ("base", "model", "lattice")] if least else [[]] * 3)
    shared = spark.sparkContext.broadcast((place, values))

    kind = texts.schema["id"].dataType.simpleString()
    names = ["row", "id", "held_out", "word", "n", "base", "model", "lattice"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row without a word for each text, with the sums over its frequent words, and a row for
        each of its other words."""
        place, values = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                source, words, numbers, sums = [], [], [], []
                for i, text in enumerate(batch.column("text")):
                    tokens = text.as_py().lower().split()
                    tokens.append(END)
                    found = np.array([place.get(t, -1) for t in tokens])
                    known = found[found >= 0]
                    source.append(i), words.append(None), numbers.append(len(known)), sums.append(values[:, known].sum(1))
                    rare = Counter(tokens[j] for j in np.flatnonzero(found < 0))
                    source += [i] * len(rare)
                    words += rare
                    numbers += rare.values()
                    sums += [np.zeros(3)] * len(rare)
                took = pa.array(source, pa.int64())
                columns = [batch.column(c).take(took) for c in ("row", "id", "held_out")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary()), pa.array(numbers, pa.int64()), *map(pa.array, np.array(sums, float).reshape(-1, 3).T)], names)

    rows = texts.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.mapInArrow(summed, f"row long, id {kind}, held_out boolean, word binary, n long, base double, model double, lattice double"), "text-words")
    rare = rows.where("word is not null").select("row", "word", "n").join(counts, "word", "left")
    new = _with_lattice(rare.where("count is null").select("row", "word", "n"), vocabulary).withColumn("count", F.lit(0).cast("long"))
    rare = rare.where("count is not null").select("row", "n", "count", "lattice").unionByName(new.select("row", "n", "count", "lattice"))
    base, model = _log10s(F.col("count"), F.col("lattice"), total, distinct)
    parts = rare.select("row", "n", F.when(F.col("count") > 0, F.col("n")).otherwise(0).alias("known"), (base * F.col("n")).alias("base"), (model * F.col("n")).alias("model"), (F.col("lattice") * F.col("n")).alias("lattice"))
    whole = rows.where("word is null").select("row", "id", "held_out", "n", F.col("n").alias("known"), "base", "model", "lattice")
    none = {"id": F.lit(None).cast(texts.schema["id"].dataType), "held_out": F.lit(None).cast("boolean")}
    # Each text has one row with its id, so the largest value is that one.
    every = whole.unionByName(parts.withColumns(none)).groupBy("row").agg(F.max("id").alias("id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n", "known", "base", "model", "lattice")])
    return every.select(
        F.col("id").alias(id_col), "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), F.col("model").alias("score"), (F.col("lattice") / math.log(10)).alias("lattice_score"),
    )
