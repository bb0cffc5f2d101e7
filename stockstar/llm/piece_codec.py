"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads characters and writes piece ids. Its normaliser turns spaces into their
mark and may put one in front; each piece is a path that reads the piece's characters; a character
that no piece covers leads through its UTF-8 bytes. A state also knows the piece just read:
an arc to the next piece costs 1, or infinitely much if byte-pair merging would have joined
characters across the border between the two. Composing the transducer with a text gives a
lattice, and its shortest path in the tropical (min, +) semiring is the encoding. That path is
the only one of finite cost, so the ids equal those of the library for a BPE model, for
which piece scores alone, as in a unigram model, would give other ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.pieces import SPACE, Remembered, Vocabulary, kept_in_worker, load_vocabulary

SLICE_ROWS = 500  # texts in a result batch
ENCODED_ROOM = 96 << 20  # bytes for the ids of segments: rare words come back too, and each costs a shortest path


class PieceTransducer:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reach: dict[str, int] = {}  # how long pieces get that begin with these three characters
        for piece in vocabulary.pieces:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 0))
        self.built = Remembered(self._borders_of)
        self.allowed = Remembered(lambda pair: self._border_stays(*pair))
        self.encoded = Remembered(self._shortest_path, ENCODED_ROOM)
        self.written = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.pieces.items()}
        self.written |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def encode(self, text: str) -> np.ndarray:
        segments = self.vocabulary.segments(self.vocabulary.normalised(text))
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, segments)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.vocabulary.add_prefix and text[:1] == " " else text

    def _shortest_path(self, segment: str) -> bytes:
        """Ids of a segment, packed as 32-bit integers. The search follows arcs of finite cost, the longest piece
        first, and steps back where none leads on. No two paths of finite cost meet, so it enters no state twice."""
        pieces, allowed, reach, n = self.vocabulary.pieces, self.allowed, self.reach.get, len(segment)
        path, last, at, end = [], "", 0, min(reach(segment[:3], 2), n)
        while at < n:
            while end > at:
                piece = segment[at:end]
                if (piece in pieces or end == at + 1) and (not at or allowed[last, piece]):
                    path.append(piece)
                    last, at, end = piece, end, min(end + reach(segment[end : end + 3], 2), n)
                    break
                end -= 1
            else:
                end = at - 1
                at -= len(path.pop())
                last = path[-1] if path else ""
        ids = []
        for piece in path:
            if piece in pieces:
                ids.append(pieces[piece])
            else:
                ids += [self.vocabulary.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
        return array("i", ids).tobytes()

    def _borders_of(self, piece: str) -> tuple[list, list] | None:
        """What stands at the piece's left and right border while it is merged together: symbols
        with the rank at which each merges away. None if merging never yields the piece."""
        rank, parts = self.vocabulary.ranks, [(c, [], []) for c in piece]
        while len(parts) > 1:
            pairs = [(rank[p], i) for i in range(len(parts) - 1) if (p := parts[i][0] + parts[i + 1][0]) in rank]
            if not pairs:
                return None
            when, i = min(pairs)
            (a, left, _), (b, _, right) = parts[i], parts[i + 1]
            parts[i : i + 2] = [(a + b, [*left, (a, when)], [*right, (b, when)])]
        symbol, left, right = parts[0]
        return [*left, (symbol, inf)], [*right, (symbol, inf)]

    def _border_stays(self, a: str, b: str) -> bool:
        """Whether merging the characters of ``a + b`` ends with these two pieces."""
        if (of_a := self.built[a]) is None or (of_b := self.built[b]) is None:
            return False
        rank, rights, lefts, i, j = self.vocabulary.ranks, of_a[1], of_b[0], 0, 0
        while True:
            (x, x_until), (y, y_until) = rights[i], lefts[j]
            # Equal ranks merge from the left: x into its left neighbour, then x with y, then y.
            if (found := rank.get(x + y)) and found < x_until and found <= y_until:
                return False
            if x_until == y_until == inf:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text back.

    Returns the id, token_ids (array of int), n_tokens and round_trip. A NULL text counts as empty and
    has no ids. round_trip is false only for texts that hold the mark for spaces itself, which
    decodes to a space. Repeated rows give repeated results. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = kept_in_worker(vocabulary.value, PieceTransducer)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                texts = batch.column("text").to_pylist()
                ids = [transducer.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                same = [transducer.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(same)], ["id", "token_ids", "round_trip"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(encoded, f"id {kind}, token_ids array<int>, round_trip boolean")
    return out.select(F.col("id").alias(id_col), "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip")


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id and text of every list of piece ids. NULL and empty lists give the empty text; ids
    that stand for no text, such as those of special tokens, are an error."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = kept_in_worker(vocabulary.value, PieceTransducer)
        for batch in batches:
            texts = [transducer.decode(np.array(ids.as_py(), np.int32)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"id {kind}, text string").withColumnRenamed("id", id_col)
