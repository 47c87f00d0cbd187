"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import random
from functools import cache
from hashlib import sha256

import pytest

from donorlens.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\x0c\r"


def plain(turns):
    """The report of one conversation, from ``(turn, role, text)``, and its repaired turns."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(k, last, added=0):
        found = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        moves = []
        if added < 3:
            moves += [(2, "I", name, "", k, added + 1) for name in ("user", "assistant")]
        if k < len(turns):
            _, role, text = turns[k]
            cost, letters, rest = best(k + 1, last)
            found.append((cost + 3, "D" + letters, rest))
            if faults[k] not in ("blank", "duplicate"):
                cut = faults[k] == "truncated"
                moves += [(cut, "K", role, text, k + 1, 0), *((2 + cut, "R", name, text, k + 1, 0) for name in ("user", "assistant"))]
        for price, letter, role, text, at, more in moves:
            if role[:1] and role[:1] in FOLLOWS[last]:
                cost, letters, rest = best(at, role[:1], more)
                found.append((price + cost, letter + letters, ((role, text), *rest)))
        return min(found, default=(10**6, "", ()))

    cost, audit, rest = best(0, "")
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = sha256("\n".join(f"{r}:{t}" for r, t in rest).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), list(rest)


def made_up(seed=5):
    pick = random.Random(seed)
    odd = {0: [(0, "user", "Hi?"), (1, "assistant", "Hello.")], 1: [(None, None, None)], 2: [(7, "system", "Be brief.")],
           3: [(0, "user", "a."), (0, "user", "a."), (None, "assistant", "b"), (9, "tool", "c!")], None: [(1, "assistant", "x.")], 4: [(0, "", "y.")] * 3}
    for k, size in enumerate((6, 25, 60), 10):
        odd[k] = [(pick.choice([None, *range(size)]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                   pick.choice(["yes.", "no", "", " \n", "why?", f"{pick.random()}.", f"{pick.random()}"])) for _ in range(size)]
    return odd


@pytest.mark.parametrize("size", [4, 4096])
def test_reports_and_repairs(spark, size):
    given = made_up()
    rows = [(k, *turn, 1) for k, turns in given.items() for turn in turns]
    # Columns that the operator does not need, with names that it uses itself.
    table = spark.createDataFrame(rows, "kin int, turn int, role string, text string, place int").repartition(4)
    want = {k: plain(turns) for k, turns in given.items()}
    got = conversations.reports(table, "kin", size=size)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {k: report for k, (report, _) in want.items()}
    turns = {}
    for kin, position, role, text in sorted(map(tuple, conversations.repaired(table, "kin", size=size).collect()), key=lambda r: r[1]):
        assert position == len(turns.setdefault(kin, []))
        turns[kin].append((role, text))
    assert turns == {k: rest for k, (_, rest) in want.items() if rest}


def test_a_wrong_guess_is_put_right(spark):
    # Every chunk but the last starts from assumed costs; a turn that the end makes dear is far away from it here.
    turns = [(k, "user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(1, 60)]
    table = spark.createDataFrame([(1, *t) for t in turns], "conv_id int, turn int, role string, text string")
    assert {tuple(r)[1:] for r in conversations.reports(table, size=3).collect()} == {plain(turns)[0]}


def test_no_turns_give_no_reports(spark):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert conversations.reports(none).collect() == [] and conversations.repaired(none).collect() == []
