"""Secrets in text: fixed patterns, and novelty under dictionary-primed compression.

The patterns find assigned passwords and keys, access keys and long hexadecimal strings. Beyond
them, a candidate is any long token that follows a sensitive word, also a
word inside another token, as in the name of a key. It is compressed behind the text around it, with a dictionary of identifiers that code is full of. An
ordinary name costs few more bytes, as it repeats what the compressor knows. A random string
doesn't compress, and is reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"key|secret|token|passw|passphrase|credential|bearer|authorization|private", re.IGNORECASE | re.ASCII)
NAME = re.compile(r"[A-Za-z_]*")  # the rest of the name in which a sensitive word stands
VALUE = re.compile(r"\W{1,6}(?:is\W+|basic\W+|bearer\W+)?([A-Za-z0-9+/_=-](?:\.?[A-Za-z0-9+/_=-]){15})", re.IGNORECASE | re.ASCII)
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*")
LEAST_CHARS = 16
IDENTIFIERS = b"""public private protected static final class interface import return function const void string
boolean integer get set add remove update delete create find load save read write open close start stop user name
value index count size length type data list map array item node parent child key token secret password credential
authorization bearer request response client server session config settings manager service handler controller factory
builder provider repository context default_value get_value set_value user_name access_token_provider secret_manager
password_reset_handler private_key_path authentication_service ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789"""
AROUND = 256  # characters of surrounding text that prime the compressor on each side
NOVEL_SHARE = 0.62  # bytes that a candidate adds for each of its characters
# Letters alone may be a word or name that the compressor hasn't met. They must be novel throughout and mix cases.
NOVEL_SHARE_OF_LETTERS = 0.9


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind, end) of what the fixed patterns find."""
    spans = []
    lower = text.lower() if "=" in text or ":" in text else ""
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if _long_hex(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


_HEX_MARKS = bytes(120 if chr(i) in "0123456789abcdef" else 32 for i in range(256))


def _long_hex(text: str) -> bool:
    return b"x" * 24 in text.encode("utf-8", "surrogatepass").translate(_HEX_MARKS)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the tokens behind sensitive words. A token is followed by its sections, if it
    holds further sensitive words, and by its parts between dots."""
    words: dict[int, int] = {}  # where a candidate starts, and the first sensitive word before it
    named = 0
    for word in SENSITIVE.finditer(text):
        if word.start() < named:
            continue  # another word of the same name
        named = NAME.match(text, word.end()).end()
        if value := VALUE.match(text, named):
            words.setdefault(value.start(1), word.start())
    tokens: dict[int, list[int]] = {}  # the end of each token, and the candidates that start in it
    end = 0
    for start in sorted(words):
        if start >= end:
            end = TOKEN.match(text, start).end()
        tokens.setdefault(end, []).append(start)
    for end, starts in tokens.items():
        sections = [(s, max(s, words[after]) if after < end else end) for s, after in zip(starts, [*starts[1:], end])]
        yield starts[0], end
        if len(sections) > 1:
            yield from sections
        for section in sections:
            yield from _parts(text, *section)


def _parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The parts between dots, if there are several."""
    return [m.span() for m in re.compile(r"[^.]+").finditer(text, start, end)] if "." in text[start:end] else []


class Novelty:
    """Finds candidates that stay incompressible next to what surrounds them."""

    def __init__(self):
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False).compress

    def spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        found = []
        taken: list[tuple[int, int]] = []  # what is known or found, as (end, start) without overlaps
        for start, _, end in known:
            if taken and start < taken[-1][0]:
                taken[-1] = max(taken[-1][0], end), taken[-1][1]
            else:
                taken.append((end, start))
        for start, end in _candidates(text):
            at = bisect_right(taken, (start, end))
            if at < len(taken) and taken[at][1] < end:
                continue
            # One random part, such as a signature, is enough to report the whole token.
            if any(self.is_novel(text, *span) for span in [(start, end), *_parts(text, start, end)]):
                found.append((start, 3, end))
                taken.insert(at, (end, start))
        return found

    def is_novel(self, text: str, start: int, end: int) -> bool:
        token = text[start:end]
        letters, share = re.search("[A-Za-z]", token), NOVEL_SHARE
        if letters and not re.search("[0-9]", token):
            letters, share = re.search("[a-z]", token) and re.search("[A-Z]", token), NOVEL_SHARE_OF_LETTERS
        if len(token) < LEAST_CHARS or not letters:
            return False
        around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode("utf-8", "replace")
        more = len(self.compress(around + token.encode())) - len(self.compress(around))
        return more >= share * len(token)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where secrets stand in each text: n_assign, n_access and n_hex count what the patterns find;
    base_sha256 is the hash of these spans, and spans lists them with the novel ones.

    A span is kind:start:end in characters, end exclusive; spans are sorted by start and joined by
    commas. A text without secrets, NULL or empty has the empty list. Novel spans never overlap
    others. Repeated rows give repeated results. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        written = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        for batch in batches:
            counts, hashes, spans = ([], [], []), [], []
            for text in batch.column("text"):
                text = text.as_py()
                base = base_spans(text)
                for kind, of_kind in enumerate(counts):
                    of_kind.append(sum(k == kind for _, k, _ in base))
                hashes.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append(written(sorted(base + novelty.spans(text, base))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(hashes), pa.array(spans)], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string").withColumnRenamed("id", id_col)
