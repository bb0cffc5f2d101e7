"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what toxic text uses more
often. Each window, a word, is compressed with both. A word that the toxic dictionary knows
and the ordinary one doesn't comes out shorter with the first. Labelled documents calibrate how
much each pair of lengths speaks for toxic text, and a logistic function of a document's
windows gives its score. Language, source and ids play no part in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.pieces import Remembered, kept_in_worker

MAX_TOXIC, MAX_ORDINARY = 2500, 7500  # documents that the model learns from, at most
ORDINARY_BYTES, TOXIC_BYTES = 112_640, 16_384
WORDS = re.compile(r"[^\W\d_]+")
LENGTHS, GAINS = 16, 20  # the grid of compressed lengths


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts. ``codes`` has two bytes for each character, so that short words, too, differ
    in compressed length."""

    codes: np.ndarray
    dictionaries: tuple[bytes, bytes]
    evidence: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list:
        out = []
        for content in self.dictionaries:
            options = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=0, write_dict_id=0)
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(compression_params=options)
            out.append(zstandard.ZstdCompressor(compression_params=options, dict_data=known).compress)
        return out

    def cells(self) -> Remembered:
        """The cell of the grid into which a word's two lengths fall."""
        ordinary, toxic = self.compressors()
        least = len(toxic(b""))

        def cell(word: str) -> int:
            window = _window(self.codes, word)
            a, b = len(ordinary(window)), len(toxic(window))
            return min(max(b - least - 4, 0), LENGTHS - 1) * GAINS + min(max(a - b, -4), GAINS - 5) + 4

        return Remembered(cell)

    def score(self, cells: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(_features(cells, self.evidence) @ self.weights, -50, 50))))


def _window(codes: np.ndarray, word: str) -> bytes:
    return codes[np.frombuffer(f" {word} ".encode("utf-16-le", "surrogatepass"), np.uint16)].tobytes()


def _features(cells: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """What a document's windows say together."""
    e, n = evidence[cells], max(len(cells), 1)
    return np.array([np.maximum(e, 0).sum() / n**0.5, e[e > 0.7].sum() / n**0.5, np.log1p((e > 1.5).sum()), np.log1p((e > 2.5).sum()), np.log(n), (e > 1.5).sum() / n, 1.0])


def _dictionary(codes: np.ndarray, repeats: dict[str, int], size: int) -> bytes:
    samples = [_window(codes, w) for w, n in sorted(repeats.items()) for _ in range(n)]
    np.random.default_rng(1).shuffle(samples)
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(_window(codes, w) for w in repeats)[-size:]


def fit(examples: Iterator[tuple[str | None, int]], toxic_share: float | None = None) -> ToxicityModel | None:
    """Learn from (text, label) pairs. ``toxic_share`` is the share of toxic documents to expect, by
    default that of the examples. None if one of the labels doesn't occur."""
    known: dict[str, int] = {}
    texts, labels, shared = [], [], (Counter(), Counter())
    for text, label in examples:
        ids = np.array([known.setdefault(w, len(known)) for w in WORDS.findall((text or "").lower())], np.int64)
        texts.append(ids), labels.append(int(label))
        shared[int(label)].update(np.unique(ids).tolist())
    y = np.array(labels)
    n = (int((y == 0).sum()), int((y == 1).sum()))
    if not all(n):
        return None
    words = list(known)
    repeats = lambda share: min(60, int(share * 1000) + 1)
    ordinary = {words[i]: repeats(c / n[0]) for i, c in shared[0].items() if c >= 3}
    more = {i: c / n[1] - 2 * (shared[0][i] + 1) / n[0] for i, c in shared[1].items() if c >= min(4, 1 + n[1] // 20)}
    toxic = {words[i]: repeats(share) + 1 for i, share in more.items() if share > 0}
    codes = np.random.default_rng(0).integers(1, 255, (65536, 2), np.uint8)
    model = ToxicityModel(codes, (_dictionary(codes, ordinary, ORDINARY_BYTES), _dictionary(codes, toxic, TOXIC_BYTES)), np.zeros(LENGTHS * GAINS), np.zeros(7))
    cell = model.cells().function
    cells = np.array([cell(w) for w in words] or [0], np.int64)
    texts = [cells[t] for t in texts]

    counts = [np.bincount(np.concatenate([t for t, l in zip(texts, y) if l == label]), minlength=LENGTHS * GAINS) + 1.0 for label in (0, 1)]
    evidence = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    x = np.array([_features(t, evidence) for t in texts])
    mean, spread = np.append(x[:, :-1].mean(0), 0), np.append(x[:, :-1].std(0) + 1e-9, 1)
    share = toxic_share if toxic_share is not None else n[1] / len(y)
    importance = np.where(y == 1, share / n[1], (1 - share) / n[0]) * len(y)
    z, w = (x - mean) / spread, np.zeros(7)
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(z @ w, -50, 50)))
        w += np.linalg.solve((z * (importance * p * (1 - p))[:, None]).T @ z + np.eye(7), z.T @ (importance * (y - p)) - w)
    scaled = w / spread
    scaled[-1] -= (scaled * mean).sum()
    return ToxicityModel(codes, model.dictionaries, evidence, scaled)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Fit on labelled documents, read whole: at most MAX_TOXIC toxic and MAX_ORDINARY others, chosen
    by a hash of their id. Rows without a label are left out."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    pick = lambda label, most: labels.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
    chosen = pick(1, MAX_TOXIC).union(pick(0, MAX_ORDINARY))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = sorted(((r["id"], r["text"] or "", r["label"]) for r in rows.toLocalIterator()), key=lambda r: (r[0], r[1]))
    return fit(((text, label) for _, text, label in rows), counts[1] / sum(counts.values()))


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's columns with score (0 to 1, higher: more likely toxic) and predicted (1 from
    0.5 on). Without a model every score is 0. NULL and empty texts are scored as texts without
    words. Repeated rows give repeated results. Columns of ``docs`` named score or predicted are
    replaced."""
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = _scorer(shared)(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn("score", scored).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _scorer(shared):
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        cell = kept_in_worker(model, ToxicityModel.cells).__getitem__
        for texts in batches:
            yield pa.array([model.score(np.array([*map(cell, WORDS.findall(t.as_py().lower()))], np.int64)) for t in texts], pa.float64())

    return scored
