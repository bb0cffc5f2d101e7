"""Passages that occur more than once, found by difference-cover anchors.

A passage repeats if ``length`` consecutive words of it start anywhere else too. Hashing every window
of that length would cost one number for each word of the corpus. Instead, short windows are hashed
at the positions of a difference cover only: residues modulo a period, chosen so that any two positions
come to lie on the cover together after the same shift. Two equal passages therefore share an anchor in the same
place. Anchors that occur once rule their surroundings out. Around the others the match is extended:
the whole windows that contain such an anchor are hashed with 128 bits and compared.

Hashes meet their equals by sorting over ranges of (hash, row). A passage that a third of all documents
share is so spread over many tasks, and only the two outermost rows of each range are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import SPACES, stored, text_of
from stockstar.llm.word_hashes import Words, slices, window_hashes

# Period: residues of which every difference modulo the period occurs.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def _cover(length: int) -> tuple[int, np.ndarray]:
    """The period for passages of ``length`` words, which leaves two fifths of them to the anchor."""
    period = max(p for p in COVERS if p == 1 or 5 * p <= 3 * length)
    return period, np.isin(np.arange(period), COVERS[period])


def without_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Each text without the words of passages that occur more than once.

    A word goes if a window of ``length`` words that contains it also starts at another place, of the same or another
    document. No place of a passage is spared. Windows are judged on the texts as they come.

    Returns one row for each row of ``docs``: the id, n_words, n_removed, kept_sha256 (of the words left, joined by
    one space) and, if asked for, these words as text. NULL, empty and blank texts have no words. Texts under ``length``
    words stay whole. Rows that repeat a longer text lose all of it. Texts of any length are read whole. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    named = F.concat_ws("=", F.length(F.col("id").cast("string")), F.col("id").cast("string"), "text")
    rows = rows.withColumn("key", F.unhex(F.sha2(named, 256)))
    kind = rows.schema["id"].dataType.simpleString()
    heads = stored(_anchored(rows, length, kind), "passage-anchors")

    # Of texts with the same words one looks for its passages elsewhere; the others know that they repeat.
    same = heads.groupBy("words_sha256").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    first = stored(same.where("copies > 1").select("words_sha256", F.col("row").alias("first")), "same-words")
    anchors = _repeated(heads.select("row", F.posexplode("anchors").alias("at", "a")), ["a"], "repeated-anchors")
    marks = anchors.groupBy("row").agg(F.collect_list("at").alias("marks"))
    lone = heads.select("row", "key", "words_sha256").join(first, "words_sha256", "left").where("first is null or first = row")
    marked = stored(lone.join(marks, "row").select("key", "row", F.col("first").isNotNull().alias("copied"), "marks"), "passage-marks")

    windows = stored(_windows(rows.select("key", "text").join(marked, "key").drop("key"), length), "passage-windows")
    places = windows.select("row", "copied", F.explode(F.arrays_zip("at", "a", "b")).alias("w")).select("row", "copied", "w.*")
    found = _repeated(places, ["a", "b"], "repeated-passages").where("not copied")
    starts = found.groupBy("row").agg(F.collect_list("at").alias("starts"))
    cut = stored(starts.join(heads.select("row", "key"), "row").select("key", "starts"), "passage-starts")

    columns = ["id", "n_words", "n_removed", "kept_sha256", *(["text"] if with_text else [])]
    shortened = _cut(rows.join(cut, "key"), length, kind)
    whole = heads.drop("anchors").join(first, "words_sha256", "left").join(cut.select("key"), "key", "left_anti")
    if with_text:
        whole = whole.join(rows.select("key", "text").dropDuplicates(["key"]), "key")
    gone = F.col("first").isNotNull() & (F.col("n_words") >= length)
    whole = whole.withColumns({
        "n_removed": F.when(gone, F.col("n_words")).otherwise(0),
        "kept_sha256": F.when(gone, F.lit(hashlib.sha256().hexdigest())).otherwise(F.lower(F.hex("words_sha256"))),
        **({"text": F.when(gone, "").otherwise(F.trim(F.regexp_replace("text", SPACES, " ")))} if with_text else {}),
    })
    return whole.select(columns).unionByName(shortened.select(columns)).withColumnRenamed("id", id_col)


def _anchored(rows: DataFrame, length: int, kind: str) -> DataFrame:
    """Number, digest of the words and anchors of each text, in the order of their positions."""
    period, on_cover = _cover(length)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"))
            sizes = np.diff(words.first)
            anchors = window_hashes(words.hashes(1), length - period + 1, 1)
            at = np.arange(len(anchors)) - np.repeat(words.first[:-1], sizes)[: len(anchors)]
            # Anchors that no window of the whole length can hold are left out.
            fits = on_cover[at % period] & (at + length - period < np.repeat(sizes * (sizes >= length), sizes)[: len(anchors)])
            ends = np.searchsorted(np.flatnonzero(fits), words.first).astype(np.int32)
            digests = [hashlib.sha256(b" ".join(words.of(i))).digest() for i in range(batch.num_rows)]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(anchors[fits].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["id", "key", "n_words", "words_sha256", "anchors"])

    out = rows.mapInArrow(anchored, f"id {kind}, key binary, n_words long, words_sha256 binary, anchors array<long>")
    return out.withColumn("row", F.monotonically_increasing_id())


def _repeated(places: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """The rows of ``places`` whose keys another row has too."""
    others = [c for c in places.columns if c not in keys]
    ranged = places.select(*keys, *others).repartitionByRange(*keys, "row").sortWithinPartitions(*keys)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, like_last, first = None, False, True  # the last row waits for the one behind it

        def judged(table: pa.Table, last: bool) -> pa.RecordBatch | None:
            nonlocal held, like_last, first
            same = np.ones(table.num_rows - 1, bool)
            for key in keys:
                values = table.column(key).to_numpy()
                same &= values[1:] == values[:-1]
            repeats = np.concatenate([[like_last], same]) | np.concatenate([same, [False]])
            edge = np.zeros(len(repeats), bool)
            edge[0], edge[-1] = first, last
            upto = len(repeats) if last else len(repeats) - 1
            held, like_last, first = table.slice(table.num_rows - 1), bool(same[-1]) if len(same) else like_last, first and not upto
            kept = pa.array((repeats | edge)[:upto])
            out = table.slice(0, upto).append_column("repeats", pa.array(repeats[:upto])).append_column("edge", pa.array(edge[:upto]))
            return out.filter(kept).combine_chunks()

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                yield from judged(pa.concat_tables([held, table]) if held else table, False).to_batches()
        if held:
            yield from judged(held, True).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.schema)
    found = stored(ranged.mapInArrow(marked, f"{schema}, repeats boolean, edge boolean"), purpose)
    # A key can go on in the next range. At most two rows of each range take part.
    across = found.where("edge").groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return found.where("repeats").select(others).unionByName(found.where("edge and not repeats").join(across, keys).select(others))


def _windows(rows: DataFrame, length: int) -> DataFrame:
    """Hashes of the windows around the repeated anchors of each text (row, copied, text, marks)."""
    period, on_cover = _cover(length)
    residues = np.flatnonzero(on_cover)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"))
            hashes, sizes, marks = words.hashes(1), np.diff(words.first), batch.column("marks")
            marked = np.repeat(np.arange(len(sizes)), np.diff(marks.offsets.to_numpy()))
            place = marks.flatten().to_numpy()
            anchor = words.first[marked] + place // len(residues) * period + residues[place % len(residues)]
            # A window holds an anchor if it starts less than a period before it.
            change = np.zeros(len(hashes) + 1, np.int32)
            np.add.at(change, np.maximum(anchor - period + 1, words.first[marked]), 1)
            np.add.at(change, anchor + 1, -1)
            at = np.arange(len(hashes)) - np.repeat(words.first[:-1], sizes)
            near = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (at + length <= np.repeat(sizes, sizes)))
            ends = pa.array(np.searchsorted(near, words.first).astype(np.int32))
            lists = [pa.array(at[near].astype(np.int32))] + [pa.array(window_hashes(h, length, seed)[near].view(np.int64)) for h, seed in ((hashes, 3), (words.hashes(2), 4))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("copied"), *[pa.ListArray.from_arrays(ends, x) for x in lists]], ["row", "copied", "at", "a", "b"])

    return rows.select("row", "copied", "text", "marks").mapInArrow(hashed, "row long, copied boolean, at array<int>, a array<long>, b array<long>")


def _cut(rows: DataFrame, length: int, kind: str) -> DataFrame:
    """Texts without the windows that begin at ``starts``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ([], [], [], [])
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                change = np.zeros(len(words) + 1, np.int32)
                begin = starts.values.to_numpy()
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length, -1)
                stays = np.cumsum(change[:-1]) == 0
                kept = b" ".join(compress(words, stays.tolist()))
                for column, value in zip(out, (len(words), int((~stays).sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "surrogatepass"))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2]), pa.array(out[3], pa.string())], ["id", "n_words", "n_removed", "kept_sha256", "text"])

    return rows.select("id", "text", "starts").mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_sha256 string, text string")
