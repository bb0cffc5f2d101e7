"""Conversation repair against a search through all edits. The conversations are made up for the test."""

import hashlib
import random
from functools import cache

from stockstar.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string"


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(turns):
    """Least (cost, letters, repaired turns) over all edits, worked out from the end."""
    faults, before = _faults(turns), {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}

    @cache
    def rest(i, last, inserted=0):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def add(price, letter, role, text, at, inserted=0):
            if last in before.get(role[:1], ()):
                cost, letters, more = rest(at, role[:1], inserted)
                ways.append((price + cost, letter + letters, (f"{role}:{text}", *more)))

        if inserted < 2:
            for role in ("user", "assistant"):
                add(3, "I", role, "", i, inserted + 1)
        if i < len(turns):
            _, role, text = turns[i]
            cost, letters, more = rest(i + 1, last)
            ways.append((4 + cost, "D" + letters, more))
            if faults[i] in ("", "truncated"):
                extra = 3 if faults[i] else 0
                add(extra, "K", role, text, i + 1)
                add(3 + extra, "R", "user", text, i + 1)
                add(3 + extra, "R", "assistant", text, i + 1)
        return min(ways, default=(10**9, "", ()))

    return rest(0, "")


def _made_up(r, n):
    texts = ["Yes.", "No!", "Why?\n", "and then", "", " \n", "Fine. ", "so:"]
    return [(r.choice([None, k, k, k + 1]), r.choice(["user", "user", "assistant", "assistant", "system", "tool", " "]), r.choice([*texts, f"Text {r.random()}.", f"Text {r.random()}."])) for k in range(n)]


def test_repair_is_the_cheapest_and_first_of_equals(spark):
    r = random.Random(2)
    conversations = {c: _made_up(r, r.randrange(1, 12)) for c in range(600)} | {None: _made_up(r, 6), 1000: _made_up(r, 120)}
    rows = [(c, t, role if role != " " else None, text, 1, "clash") for c, turns in conversations.items() for t, role, text in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    log = {}
    for x in sorted(repair.repaired_turns(table).where("edit != 'D'").collect(), key=lambda x: x.place):
        log.setdefault(x.conv_id, []).append(f"{x.role}:{x.text}")
    got = {x.conv_id: x for x in repair.repair_report(table).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, letters, left = _cheapest(turns)
        x, faults, numbers = got[c], _faults(turns), {t[0] for t in turns} - {None}
        assert (x.cost, x.audit, x.repaired_sha256) == (cost, letters, hashlib.sha256("\n".join(left).encode()).hexdigest())
        assert log.get(c, []) == [*left]
        assert [x.blank, x.duplicate, x.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert x.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert x.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_a_long_conversation_needs_little_memory():
    most = 0

    def turns():
        nonlocal most
        for k in range(20_000):
            yield k, ("user", "assistant")[k % 2], f"Turn {k}.", False
            most = max(most, k - done[0])

    done = [0]
    for _ in repair.repaired(turns(), repair.Findings()):
        done[0] += 1
    assert done[0] == 20_000 and most <= 4 * repair.SETTLE_AFTER


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repaired_turns(none).count() == repair.repair_report(none).count() == 0
