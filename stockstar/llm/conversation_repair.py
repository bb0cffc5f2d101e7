"""Cheapest repair of the turn order of conversations, by a Viterbi search that settles as it goes.

A sound conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant. Turns can be kept, given another role, deleted or inserted, at fixed costs. For each state in which the
conversation can be after a turn, the search keeps one survivor: the cheapest edits so far and, among equally cheap
ones, those whose letters come first in the alphabet. Inserted turns count with the turn behind them, so no two
survivors' letters begin with one another, and their order carries over from turn to turn: ties are decided on
complete strings without going through them again.

Survivors are branches of a tree of back pointers with reference counts. What all of them share can no
longer change. It is written out and forgotten, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\x0c"
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF for keeping a turn that breaks off
# Any state can follow the best way on from any other for this much more, so a survivor that is dearer
# than another by more has lost.
SWITCH = max(DELETE + INSERT, 2 * INSERT)
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EXPECTED = "uuau"  # who speaks next in each state
ENDINGS = ("", "ua", "a", "")  # what a conversation that ends in each state lacks
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
SETTLE_AFTER = 64  # turns, or as many as stayed open the last time
BATCH_ROWS = 2000


@dataclass(slots=True)
class Step:
    """The edits at one turn on a way through the conversation. ``uses`` counts the steps that build on it."""

    before: Step | None
    inserted: str = ""
    edit: str = ""
    role: str = ""
    text: str = ""
    uses: int = 0

    def edits(self) -> Iterator[tuple[str, str, str]]:
        yield from inserted(self.inserted)
        if self.edit:
            yield self.edit, self.role, self.text


def inserted(initials: str) -> Iterator[tuple[str, str, str]]:
    return (("I", ROLES[i], "") for i in initials)


@dataclass(slots=True)
class Findings:
    """What is wrong with a conversation, and what its repair costs."""

    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0


@cache
def _moves(costs: tuple, order: tuple, initial: str, fault: str) -> tuple[int, tuple, tuple, list]:
    """How the search goes on at a turn. ``costs`` has each state's cost, None if it can't be reached, and
    ``order`` its survivor's place in the alphabet. Returns the least new cost, the costs beyond it, the new
    order, and for each state that can be reached the old state, the inserted roles, the edit and the new role.
    Few different calls occur, so each is worked out once."""
    best: dict[int, tuple] = {}
    keep = CUT_OFF if fault == "truncated" else 0
    for origin in (s for s in STATES if costs[s] is not None):
        state = origin
        for missing in ("", EXPECTED[origin], EXPECTED[origin] + EXPECTED[FOLLOWS[origin, EXPECTED[origin]]]):
            moves = [(DELETE, "D", "", state)]
            if fault not in ("blank", "duplicate"):
                moves.append((keep + RELABEL, "R", EXPECTED[state], FOLLOWS[state, EXPECTED[state]]))
                if (state, initial) in FOLLOWS:
                    moves.append((keep, "K", "", FOLLOWS[state, initial]))
            for price, edit, role, to in moves:
                way = (costs[origin] + INSERT * len(missing) + price, order[origin], "I" * len(missing) + edit, origin, missing, edit, role)
                best[to] = min(best.get(to, way), way)
            state = FOLLOWS[state, EXPECTED[state]]
    least = min(way[0] for way in best.values())
    best = {s: way for s, way in best.items() if way[0] <= least + SWITCH}
    places = {s: i for i, s in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
    return least, tuple(best[s][0] - least if s in best else None for s in STATES), tuple(places.get(s) for s in STATES), [(s, *best[s][3:]) for s in best]


def repaired(turns: Iterable[tuple[int | None, str, str, bool]], findings: Findings) -> Iterator[tuple[str, str, str]]:
    """The cheapest edits of one conversation as (letter, role, text), in order. ``turns`` has number, role, text and
    whether an earlier turn has the same role and text. ``findings`` is filled on the way."""
    root = Step(None)
    survivors, costs, order = {START: root}, (0, None, None, None), (0, None, None, None)
    first = last = None
    numbers = open_turns = 0
    limit, previous = SETTLE_AFTER, None
    for number, role, text, again in turns:
        if number is not None and number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
        end = text.rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else ""
        if fault:
            setattr(findings, fault, getattr(findings, fault) + 1)
        initial = role[:1]
        findings.illegal += previous is not None and previous + initial not in SOUND_PAIRS
        previous = initial

        least, costs, order, moves = _moves(costs, order, initial, fault)
        findings.cost += least
        old, survivors = survivors, {}
        for state, origin, missing, edit, new_role in moves:
            old[origin].uses += 1
            survivors[state] = Step(old[origin], missing, edit, ROLES.get(new_role, role), text)
        for step in old.values():
            while not step.uses and step is not root:  # no survivor builds on it
                step = step.before
                step.uses -= 1
        open_turns += 1
        if open_turns >= limit:
            path = _path(next(iter(survivors.values())), root)
            while path and root.uses == 1:  # all survivors share the next step
                root = path.pop()
                root.before = None
                yield from root.edits()
            open_turns, limit = len(path), max(SETTLE_AFTER, 2 * len(path))
    ways = [(costs[s] + INSERT * len(ENDINGS[s]), order[s], s) for s in survivors]
    more, _, state = min(ways)
    findings.cost += more
    findings.gaps = last - first + 1 - numbers if numbers else 0
    for step in reversed(_path(survivors[state], root)):
        yield from step.edits()
    yield from inserted(ENDINGS[state])


def _path(step: Step, root: Step) -> list[Step]:
    """The steps from the newest one back to the root, exclusive."""
    path = []
    while step is not root:
        path.append(step)
        step = step.before
    return path


def _in_order(conversations: DataFrame) -> DataFrame:
    """The turns (id, turn, role, text, again), those of a conversation together and in order."""
    rows = conversations.select(F.col("conv_id").alias("id"), F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("id")
    earlier = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("again", F.row_number().over(earlier) > 1).sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and turns, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return ((conv, (row[1:] for row in turns)) for conv, turns in groupby(rows, lambda row: row[0]))


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """All turns (conv_id, turn, role, text) after the cheapest repair, and how each came about.

    Returns conv_id, place (from 0, in the repaired conversation; NULL for deleted turns), edit (K kept, R given another
    role, I inserted, D deleted), role and text. Blank turns and repeats of an earlier one are always deleted. NULL as role or
    text counts as one space, so such a text is blank. Turns are taken by number, NULL first; turns with the same number by role and
    text. NULL as conv_id is a conversation of its own. Turns of any length are kept whole. An empty table gives an
    empty result. Other columns are ignored.

    One task reads a conversation from begin to end and holds only its open turns.
    """
    rows = _in_order(conversations)
    id_type = rows.schema["id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv, turns in _each(batches):
                place = 0
                for edit, role, text in repaired(turns, Findings()):
                    yield conv, None if edit == "D" else place, edit, role, text
                    place += edit != "D"

        yield from _as_batches(edits(), pa.schema([("conv_id", ids), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))

    ids = _arrow_type(rows)
    return rows.mapInArrow(repair, f"conv_id {id_type}, place long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair (see ``repaired_turns``).

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated turns (by the
    first of these faults), illegal (neighbours whose roles don't follow each other), cost, audit (the letters of all edits in
    order) and repaired_sha256 (hash of the repaired turns, each as role:text, joined by line breaks).
    """
    rows = _in_order(conversations)
    id_type = rows.schema["id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[tuple]:
            for conv, turns in _each(batches):
                findings, audit, digest, between = Findings(), [], hashlib.sha256(), ""
                for edit, role, text in repaired(turns, findings):
                    audit.append(edit)
                    if edit != "D":
                        digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                        between = "\n"
                yield conv, *[getattr(findings, c) for c in counts], "".join(audit), digest.hexdigest()

        yield from _as_batches(lines(), pa.schema([("conv_id", ids), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    ids = _arrow_type(rows)
    return rows.mapInArrow(report, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)
