"""Periodic runs against a brute-force version, on texts made up for the test."""

import random
from collections import Counter

from stockstar.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def _runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length, run = j + q - i, words[i : j + q]
            if j > i and length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts(spark):
    r = random.Random(7)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "é\x0b" * 30_000, "a b " * 4, "a b " * 3 + "a"]
    for _ in range(300):
        words, alphabet = [], r.choice(["ab", "abc", "abcdefgh"])
        while len(words) < r.randrange(1, 150):
            period = [r.choice(alphabet) for _ in range(r.randrange(1, 10))]
            words += (period * r.randrange(1, 9))[: r.randrange(1, 60)]
        texts.append("  ".join(words))
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[20], "", 0), (None, texts[21], "", 0)]
    want = Counter()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        found = [(0, 30_000, 1)] if text == texts[6] else _runs(words)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        want[i, tuple(found), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    got = periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter((x.doc_id, tuple(map(tuple, x.runs)), x.collapsed) for x in got) == want
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_successors():
    import numpy as np

    r = np.random.default_rng(1)
    values = r.permutation(37)
    low = r.integers(0, 37, 500)
    high, least = low + r.integers(0, 38 - low), r.integers(0, 39, 500)
    want = [min([v for v in values[a:b] if v >= x], default=-1) for a, b, x in zip(low, high, least)]
    assert periodic_runs.WaveletTree(values).successor(low, high, least).tolist() == want
