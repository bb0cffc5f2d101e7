"""The words of many texts as arrays, so that numpy can hash and compare them all at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[*range(9, 14), 32]] = True
CHUNK_BYTES = 1 << 20  # bytes hashed at once
SLICE_BYTES = 8 << 20  # texts handled at once, unless one text alone is longer


@lru_cache(maxsize=2)
def _randomness(seed: int) -> tuple[np.ndarray, int, int]:
    """A random number for each byte, an odd base, and the base's inverse modulo 2**64."""
    r = np.random.default_rng(seed)
    base = int(r.integers(1, 1 << 62)) * 8 + 5
    return r.integers(1, 1 << 63, 256).astype(np.uint64), base & (1 << 64) - 1, pow(base, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 or more, modulo 2**64."""
    return _powers(base, 1 << max(n - 1, 1).bit_length())


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that spreads each bit over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a column of texts. Word k has the bytes ``data[starts[k]:ends[k]]``, and text i the
    words ``first[i]`` to ``first[i + 1]``, exclusive."""

    def __init__(self, texts: pa.StringArray):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = bounds = offsets - offsets[0]
        letters = np.zeros(len(self.data) + 2, bool)
        np.logical_not(SPACE_BYTES[self.data], out=letters[1:-1])
        starts, ends = letters[1:-1] & ~letters[:-2], letters[1:-1] & ~letters[2:]
        inner = bounds[(bounds > 0) & (bounds < len(self.data))]  # words end where their text does
        starts[inner] = letters[1:-1][inner]
        ends[inner - 1] = letters[1:-1][inner - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word."""
        values, base, inverse = _randomness(seed)
        out, at, n = np.empty(len(self.starts), np.uint64), 0, len(self.starts)
        while at < n:
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + CHUNK_BYTES, "right")))
            size = int(self.ends[to - 1] - begin)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[begin : begin + size]] * powers(base, size)[:size], out=sums[1:])
            left, right = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = mixed((sums[right] - sums[left]) * powers(inverse, size)[left])
            at = to
        return out

    def of(self, text: int) -> list[bytes]:
        """The words of one text."""
        return self.data[self.bounds[text] : self.bounds[text + 1]].tobytes().split()


def window_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive word hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    _, base, inverse = _randomness(seed)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words))[: len(words)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * powers(inverse, len(words))[: len(words) - length + 1])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to
