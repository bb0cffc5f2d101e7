"""Runs of words that repeat with a period, found by internal pattern matching.

A run is a stretch of words in which each equals the one a period later, for four periods or more. The
words of many texts form one sequence, with a separator of its own behind each stretch, and get a
suffix array by doubling. For every power of two, blocks of that length are looked up in the window behind
them: the wavelet tree over the suffix array gives the next place, among all places where the block
occurs, that follows the block's own (a range successor). Inside a run the places of a long enough block form a progression with
the run's period as its step, so the distance to the next place is a candidate. Each candidate is
extended both ways by comparing names of equal blocks, longest blocks first.

Before that, whatever can't lie in a run is left out: each three consecutive words of a run occur at least
three times in their text. In prose few stretches pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import text_of
from stockstar.llm.word_hashes import Words, mixed, slices, window_hashes

LEAST_WORDS, LEAST_PERIODS = 6, 4


class WaveletTree:
    """Range queries over a permutation, many at a time. ``before[b]`` counts the zeros of bit b in front of
    each place."""

    def __init__(self, values: np.ndarray):
        self.bits, self.before = range(max(len(values) - 1, 1).bit_length() - 1, -1, -1), []
        for bit in self.bits:
            zero = (values >> bit & 1) == 0
            self.before.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on in each range of places, or -1."""
        smaller, lo, hi = np.zeros(len(low), np.int64), low, high
        for bit, before in zip(self.bits, self.before):
            zeros_lo, zeros_hi, one = before[lo], before[hi], (least >> bit & 1) == 1
            smaller += np.where(one, zeros_hi - zeros_lo, 0)
            lo, hi = (np.where(one, before[-1] + x - zeros, zeros) for x, zeros in ((lo, zeros_lo), (hi, zeros_hi)))
        found = (smaller < high - low) & (least < len(self.before[0]) - 1)
        rank, lo, hi, value = smaller[found], low[found], high[found], 0
        for bit, before in zip(self.bits, self.before):
            zeros_lo, zeros_hi = before[lo], before[hi]
            one = rank >= zeros_hi - zeros_lo
            rank = rank - np.where(one, zeros_hi - zeros_lo, 0)
            lo, hi = (np.where(one, before[-1] + x - zeros, zeros) for x, zeros in ((lo, zeros_lo), (hi, zeros_hi)))
            value = value + (one.astype(np.int64) << bit)
        out = np.full(len(low), -1)
        out[found] = value
        return out


def block_names(symbols: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each power of two up to ``longest``: a name for the block of that length at every place, being where its
    occurrences begin in the suffix array. Then that array, sorted by the longest blocks."""
    names, size = [], 1
    keys = symbols
    while True:
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        name = np.empty(len(keys), np.int64)
        name[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        names.append(name)
        if size * 2 > longest:
            return names, order
        keys = name * (len(name) + 1)
        keys[:-size] += name[size:] + 1
        size *= 2


def runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence whose stretches, of at most ``longest``
    symbols, end in symbols that occur once. Sorted by start, then period."""
    names, places = block_names(symbols, max(longest // 2, 1))
    tree, ends, found = WaveletTree(places), None, []
    for level, name in enumerate(names):
        size = 1 << level
        sizes = np.bincount(name, minlength=len(name))
        at = np.arange(0, len(name), max(size // 2, 1))
        at = at[sizes[name[at]] > 1]
        after = tree.successor(name[at], name[at] + sizes[name[at]], at + 1)
        near = (after >= 0) & (after - at <= size)
        found.append(np.stack([at[near], after[near] - at[near]]))
    at, period = np.unique(np.concatenate(found, axis=1), axis=1)
    begin, end = at.copy(), at + period  # equal from begin and begin + period on, up to end
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        while True:  # a block length may fit again, at the longest level many times
            fits = end + size <= len(name)
            fits[fits] = name[end[fits]] == name[end[fits] - period[fits]]
            back = begin >= size
            back[back] = name[begin[back] - size] == name[begin[back] - size + period[back]]
            if not (fits.any() or back.any()):
                break
            end[fits] += size
            begin[back] -= size
    length = end - begin
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    out = np.unique(np.stack([begin, period, length])[:, long], axis=1)
    return out[[0, 2, 1]]


def _stretches(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the stretches of words that can hold a run."""
    inside = np.flatnonzero(text[2:] == text[:-2])
    triples = mixed(window_hashes(hashes, 3, 1) + text[: max(len(text) - 2, 0)].astype(np.uint64))[inside]
    _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
    often = inside[counts[which] >= 3]
    breaks = np.flatnonzero((np.diff(often, prepend=-2) != 1) | (np.diff(text[often], prepend=-1) != 0))
    lengths = np.diff(np.append(breaks, len(often))) + 2
    return often[breaks][lengths >= LEAST_WORDS], lengths[lengths >= LEAST_WORDS]


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the (start, length, period) of every run in the texts."""
    hashes, sizes = words.hashes(1), np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin, lengths = _stretches(hashes, text)
    if not len(begin):
        return np.empty(0, np.int64), np.empty((3, 0), np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])  # one more for each separator
    stretch = np.repeat(np.arange(len(begin)), lengths + 1)
    origin = begin[stretch] + np.arange(offsets[-1]) - offsets[stretch]
    _, symbols = np.unique(hashes[np.minimum(origin, len(hashes) - 1)], return_inverse=True)
    symbols[offsets[1:] - 1] = len(symbols) + np.arange(len(begin))
    start, length, period = runs(symbols, int(lengths.max()))
    start = origin[start]
    return text[start], np.stack([start - words.first[text[start]], length, period])


def collapsed(words: list, found: np.ndarray) -> list:
    """The words that no run repeats: of each run, its first period stays unless another run covers it."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[0] + found[2], 1)
    np.add.at(change, found[0] + found[1], -1)
    return list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run reduced to its first period.

    A run is a longest stretch of words in which words one period apart are equal, of at least six words and four
    periods; its period is the smallest that fits. Returns the id, runs (an array of start, length and period, in words
    and sorted by start, then period) and collapsed (the words left, joined by one space). NULL, empty and blank texts have
    no runs and collapse to the empty text. Texts are read whole whatever their length. Repeated rows give repeated
    results. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"))
            text, found = runs_of(words)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["start", "length", "period"])
            short = [b" ".join(collapsed(words.of(i), found[:, ends[i] : ends[i + 1]]) if ends[i] < ends[i + 1] else words.of(i)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans), pa.array(short, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(searched, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
