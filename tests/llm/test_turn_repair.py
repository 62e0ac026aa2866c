"""Conversation repair against trying all edits, on turns made up for the test."""

import hashlib
import random
from functools import cache

import pytest

from tripsight.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(kinds):
    """(cost, letters) by trying all edits; kinds are (role initial, fault)."""

    @cache
    def go(i, before, added):
        then = "a" if before == "u" else "u"
        ways = [(0, "")] if i == len(kinds) and before in ("", "a") else []
        if added < 3:
            ways.append((5, "I", i, then, added + 1))
        if i < len(kinds):
            role, fault = kinds[i]
            ways.append((2, "D", i + 1, before, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                ways += [(extra, "K", i + 1, role, 0)] if role == then or (role == "s" and not before) else []
                ways.append((1 + extra, "R", i + 1, then, 0))
        found = []
        for cost, edit, *after in ways:
            more, letters = go(*after) if after else (0, "")
            found.append((cost + more, edit + letters))
        return min(found) if found else (10**9, "~")

    for i in range(len(kinds), 0, -1):  # from the end on, so that calls don't nest deeply
        for before in ("", "s", "u", "a"):
            go(i, before, 0)
    return go(0, "", 0)


def diagnosed(rows):
    """Turns in order with their faults, and how many can't follow the one before."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, *_ in rows))
    seen, found = set(), []
    for *_, role, text in rows:
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    initials = [r[:1] for r, *_ in found]
    return found, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def expected(rows):
    turns, illegal = diagnosed(rows)
    cost, audit = cheapest(tuple((r[:1], fault) for r, _, fault in turns))
    out, before, left = [], "", iter(turns)
    for edit in audit:
        role, text, _ = ("", "", None) if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if before == "u" else "user"
            before = role[:1]
            out.append(f"{role}:{text}")
    faults = [f for *_, f in turns]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(conversations, longest, seed):
    rng = random.Random(seed)
    return [(c, rng.choice([None, *range(12)]), rng.choice(["user", "user", "assistant", "assistant", "system", None, "tool"]),
             rng.choice([f"Said {rng.randrange(9)}.", "So it is!", "Cut off, ", "Why?\n", None, "", "\t"]), "x")
            for c in range(conversations) for _ in range(rng.randrange(1, longest))]


@pytest.mark.parametrize(("conversations", "longest"), [(300, 14), (2, 900)])
def test_repairs_are_the_cheapest(spark, conversations, longest):
    rows = made_up(conversations, longest, conversations)  # two long conversations are spread over all tasks
    edits = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_summary(edits).collect()}
    assert got == {c: expected([r for r in rows if r[0] == c]) for c in range(conversations)}


def test_no_turns_and_gaps(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_summary(turn_repair.repair_conversations(empty)).count() == 0
    turns = spark.createDataFrame([(1, 2), (1, 2), (1, 7), (1, None), (2, None)], "conv_id long, turn long")
    assert dict(map(tuple, turn_repair.turn_gaps(turns).collect())) == {1: 4, 2: 0}
