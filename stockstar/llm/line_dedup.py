"""Repeated lines across documents, found in a range-partitioned stream.

Lines travel as 128-bit hashes, never as text. They are partitioned by ranges of (hash, document,
position) and sorted within them, so each task streams over whole runs of a line with the
document that keeps it first. A very common line spans several partitions: only rows of a
partition's first and last line can be undecided, and a summary of these few lines settles
them. The result is one compressed bitmap of kept lines for each document that loses some.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import stored

SPACE_BYTES = b" \t\n\r\x0b\x0c"


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with a hash of their text: rows that share an id may differ in text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that stay, for each document that loses some: id, print (hash of the text) and
    kept, a zlib-compressed bitmap with one bit for each line.

    A line is compared without white space at its ends and with A-Z in lower case. Lines of at
    least ``min_chars`` characters found in at least ``min_docs`` documents stay only in the document
    with the largest id that has them, there with all their repeats. A NULL id counts as
    the smallest. Documents without such lines, NULL and empty texts have no row.
    """
    rows = _keyed(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, at, total, keys = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                lines = text.as_py().split(b"\n")
                for i, line in enumerate(lines):
                    key = line.strip(SPACE_BYTES)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        source.append(row), at.append(i), total.append(len(lines)), keys.append(xxhash.xxh3_128_digest(key.lower()))
            took = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(took), batch.column("print").take(took), pa.array(keys, pa.binary()), pa.array(at, pa.int32()), pa.array(total, pa.int32())], ["id", "print", "key", "line", "n_lines"]
            )

    order = [F.col("key"), F.col("id").desc(), F.col("print"), F.col("line")]
    lines = rows.mapInArrow(hashed, f"id {kind}, print long, key binary, line int, n_lines int")
    lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows to drop have no key. Rows with a key wait for what other partitions have of it;
        those without a line only tell which documents have the key."""
        first = key = None
        seen: list = []  # the first documents of the current line, at most min_docs
        waiting: list = []  # its rows beyond the first document while too few documents are known
        for batch in batches:
            out: list = []
            for row in zip(*map(pa.Array.to_pylist, batch.columns)):
                doc = row[0]
                if row[2] != key:
                    first, key = (row[2] if key is None else first), row[2]
                    seen, waiting = [], []
                if key == first:
                    out.append(row)
                    continue
                if len(seen) < min_docs and (not seen or seen[-1] != doc):
                    seen.append(doc)
                if doc == seen[0]:
                    continue
                dropped = (doc, row[1], None, row[3], row[4])
                if len(seen) < min_docs:
                    waiting.append(row)
                    continue
                out += [(w[0], w[1], None, w[3], w[4]) for w in waiting]
                waiting = []
                out.append(dropped)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), batch.schema.types)] if out else [pa.array([], t) for t in batch.schema.types], schema=batch.schema)
        if key != first:
            last = waiting + [(doc, None, key, None, None) for doc in seen]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*last), batch.schema.types)], schema=batch.schema)

    found = stored(lines.mapInArrow(streamed, lines.schema), "repeated-lines")
    edge = found.where("key is not null")
    docs_of = edge.groupBy("key", "id").agg(F.lit(1).alias("one")).groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("owner"))
    # At most two lines for each partition, so this table is small.
    common = F.broadcast(docs_of.where(F.col("n") >= min_docs))
    late = edge.where("line is not null").join(common, "key").where(~F.col("id").eqNullSafe(F.col("owner")))
    drops = found.where("key is null").select("id", "print", "line", "n_lines").union(late.select("id", "print", "line", "n_lines"))
    lists = drops.groupBy("id", "print").agg(F.first("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for n, gone in zip(batch.column("n_lines").to_pylist(), batch.column("lines").to_pylist()):
                kept = np.ones(n, bool)
                kept[gone] = False
                bitmaps.append(zlib.compress(np.packbits(kept).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("print"), pa.array(bitmaps, pa.binary())], ["id", "print", "kept"])

    return lists.mapInArrow(packed, f"id {kind}, print long, kept binary")


def without_repeats(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Every document's text with only the lines that its bitmap keeps (see ``keep_bitmaps``), as
    id, n_lines (before), n_dropped, kept_sha256 and, unless ``with_text`` is false, text. A NULL or
    empty text is one empty line. Repeated rows give repeated results."""
    rows = _keyed(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    bitmaps = stored(keep_bitmaps(docs, min_chars, min_docs, id_col, text_col), "keep-bitmaps").select(F.col("id").alias("of"), F.col("print").alias("of_print"), "kept")
    joined = rows.join(bitmaps, F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")), "left").select("id", "text", "kept")

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, drops, hashes, texts = [], [], [], []
            for text, packed in zip(batch.column("text"), batch.column("kept").to_pylist()):
                text = text.as_py()
                total, dropped = text.count(b"\n") + 1, 0
                if packed is not None:
                    kept = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=total)
                    dropped = total - int(kept.sum())
                    text = b"\n".join(line for line, keep in zip(text.split(b"\n"), kept) if keep)
                totals.append(total), drops.append(dropped), hashes.append(hashlib.sha256(text).hexdigest())
                texts.append(text if with_text else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(drops, pa.int64()), pa.array(hashes), pa.array(texts, pa.binary())], ["id", "n_lines", "n_dropped", "kept_sha256", "text"])

    out = joined.mapInArrow(applied, f"id {kind}, n_lines long, n_dropped long, kept_sha256 string, text binary")
    return out.select(F.col("id").alias(id_col), "n_lines", "n_dropped", "kept_sha256", *[F.col("text").cast("string").alias(text_col)] * with_text)
