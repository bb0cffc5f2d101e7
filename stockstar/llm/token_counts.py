"""Token counts by byte-pair merging with a heap and a linked list.

A segment starts as one symbol for each character. The adjacent pair whose piece has the
lowest rank merges first, the leftmost one among equals. The count is the number of initial
symbols minus the merges, so no token is looked up or emitted. A character without a piece of its own
counts as its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.pieces import Remembered, Vocabulary, kept_in_worker, load_vocabulary


def count_segment(vocabulary: Vocabulary, segment: str) -> int:
    """Tokens of one segment of a normalised text. A symbol is known by where it starts; ``after``
    has the start of the next one, or 0 once the symbol has merged into the one before it."""
    rank, size = vocabulary.ranks.get, len(segment)
    before, after = [*range(-1, size)], [*range(1, size + 1)]
    heap = [r * size + i for i in range(size - 1) if (r := rank(segment[i : i + 2]))]
    heapify(heap)
    merges = 0
    while heap:
        r, left = divmod(heappop(heap), size)
        right = after[left]
        if not right or right == size or rank(segment[left : (end := after[right])]) != r:
            continue  # one of the two has merged with another symbol since
        merges += 1
        after[left], after[right] = end, 0
        if end < size:
            before[end] = left
            if r := rank(segment[left : after[end]]):
                heappush(heap, r * size + left)
        if left and (r := rank(segment[(other := before[left]) : end])):
            heappush(heap, r * size + other)
    if vocabulary.characters.issuperset(segment):
        return size - merges
    # What is left of a character without a piece are its bytes.
    alone = [c for i, c in enumerate(segment) if after[i] == i + 1 and c not in vocabulary.characters]
    return size - merges + sum(len(c.encode("utf-8", "surrogatepass")) - 1 for c in alone)


def _remembered_counts(vocabulary: Vocabulary) -> Remembered:
    return Remembered(lambda segment: count_segment(vocabulary, segment))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each text.

    Counts equal those of the SentencePiece library for the model, without begin, end or other
    special tokens; their strings inside a text are ordinary text. A NULL text counts as empty
    and has no tokens. Repeated rows give repeated results. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        counts = kept_in_worker(words, _remembered_counts)
        for batch in batches:
            tokens = [sum(map(counts.__getitem__, words.segments(words.normalised(t.as_py())))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
