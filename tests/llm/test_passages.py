"""Repeated passages against a brute-force version, on texts made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from stockstar.llm import passage_dedup

SCHEMA = "doc_id long, text string, key string, row string, at int, id string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = [f"w{i}é"[: r.randrange(2, 7)] + str(i) for i in range(400)]
    prose = lambda n: [r.choice(words) for _ in range(n)]
    shared, long = prose(60), prose(300)
    texts = [None, "", " \n\t ", "one", " ".join(prose(35)), " ".join(shared[:35]), " ".join(shared[:34]), "ab " * 90, "  x y " * 40]
    for _ in range(25):  # the same passage, cut differently, in many documents
        a, b = r.randrange(20), r.randrange(30, 61)
        texts.append("\n".join(prose(r.randrange(50)) + shared[a:b] + prose(r.randrange(50))))
    for at in range(0, 40, 3):  # near copies
        texts.append("  ".join([*long[:at], "changed", *long[at + 1 :]]))
    same = " ".join(prose(80))
    texts += [same, same, same + " ", " ".join(long * 2), " ".join(prose(3000))]
    made = [(i, t, "clash", "x", 1, "y") for i, t in enumerate(texts)]
    return [*made, made[4], made[3], (None, same, "", "", 0, ""), (None, texts[9], "", "", 0, ""), (5, " ".join(prose(70)), "", "", 0, "")]


@pytest.mark.parametrize("length", [35, 8, 2, 1])
def test_repeated_passages(spark, rows, length):
    texts = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    seen = Counter(tuple(w[k : k + length]) for _, w in texts for k in range(len(w) - length + 1))
    want = Counter()
    for i, w in texts:
        gone = {k + j for k in range(len(w) - length + 1) if seen[tuple(w[k : k + length])] > 1 for j in range(length)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()] += 1
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = passage_dedup.without_repeats(docs, length)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256", "text"]
    assert Counter(map(tuple, got.collect())) == want
    assert Counter(map(tuple, passage_dedup.without_repeats(docs, length, with_text=False).collect())) == Counter(k[:4] for k in want.elements())


def test_no_documents(spark):
    assert passage_dedup.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
