"""A SentencePiece vocabulary with byte fallback, and how its texts fall into segments."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

SPACE = "▁"  # stands for a space inside pieces
NORMAL, USER_DEFINED, BYTE = 1, 4, 6  # types of pieces in a model file


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` has the ids. ``ranks``, from 1: pieces of a lower rank merge first."""

    pieces: dict[str, int]
    ranks: dict[str, int]
    byte_ids: tuple[int, ...]
    add_prefix: bool

    @cached_property
    def characters(self) -> frozenset[str]:
        return frozenset(p for p in self.pieces if len(p) == 1)

    @cached_property
    def segments(self) -> Callable[[str], list[str]]:
        """Cuts a normalised text where no piece can lie across the cut: before a space that
        follows another character, and around characters that only occur alone."""
        joined = [p for p in self.pieces if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in joined):
            return lambda text: [text] if text else []
        letters = re.escape("".join(sorted(set("".join(joined)) - {SPACE})))
        return re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|." if letters else ".", re.DOTALL).findall

    def normalised(self, text: str) -> str:
        text = text.replace(" ", SPACE)
        return SPACE + text if self.add_prefix and text else text


def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model file. Its normaliser may escape spaces and add a leading one; a model
    that also rewrites characters or drops spaces is refused."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path}: only models with byte fallback that keep characters and spaces are supported")
    if any(p.type == USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path}: models with pieces defined by the user are not supported")
    scores = sorted({p.score for p in model.pieces if p.type == NORMAL}, reverse=True)
    place = {score: i + 1 for i, score in enumerate(scores)}
    pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
    ranks = {p: place[model.pieces[i].score] for p, i in pieces.items()}
    return Vocabulary(pieces, ranks, tuple(i for i, p in enumerate(model.pieces) if p.type == BYTE), rules.add_dummy_prefix)


def _bytes_of(value) -> int:
    """About how much memory a value takes, with what is inside lists and tuples."""
    size = sys.getsizeof(value)
    return size + sum(map(_bytes_of, value)) if type(value) in (tuple, list) else size


class Remembered(dict):
    """A function's results by argument, in at most about ``room`` bytes. Once half of it is full, what is held
    becomes the older half, and of this only what is asked for again is kept. So frequent words are worked out
    once, and long ones can't fill the memory."""

    def __init__(self, function: Callable, room: int = 32 << 20):
        super().__init__()
        self.function, self.room, self.used, self.older = function, room, 0, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
        if self.used >= self.room / 2:
            self.older = dict(self)
            self.clear()
            self.used = 0
        self.used += _bytes_of(key) + _bytes_of(value) + 100  # and its place in the table
        self[key] = value
        return value


_KEPT: list = []


def kept_in_worker(model, build: Callable):
    """What ``build`` makes of a model, kept in this Python worker from task to task. A worker keeps one thing at a
    time: what another operator left is freed first."""
    if not _KEPT or _KEPT[0] is not model:
        _KEPT.clear()
        _KEPT[:] = [model, build(model)]
    return _KEPT[1]
