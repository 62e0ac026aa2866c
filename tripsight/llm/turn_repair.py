"""Repair the turns of conversations with the cheapest edits, block by block from tables.

A repaired conversation is empty, or has an optional system turn and then user
and assistant in turn. How far a conversation has come is one of four states,
and the costs of finishing it from each state form a vector. Less their minimum, only a
few such vectors occur. So what a turn does to every vector is known in
advance, and from that what every block of a few turns does (the method of the Four Russians).

Conversations are read from the end by looking up whole blocks. Then each block is
expanded backward from the vector behind it, and the edits are chosen from its start on, the
least letter first among equally cheap ones. A long conversation is spread over tasks: each
sums up its piece for every possible vector and state, and the few sums tell where every piece begins and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.session import default_partitions, shared_dir

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5  # costs of the edits, and of leaving a turn that is cut off
FAULTS = [None, "blank", "duplicate", "truncated"]
INITIALS = "sua"
BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [USER, USER, ASSISTANT, USER]  # the turn to add after each state
ROLES = [None, "system", "user", "assistant"]
# What matters for the edits of a turn, whose code is its kind of role (s, u, a, other) times 4 plus its fault: whether it
# must go (0), or else its kind of role and whether it is cut off.
CODE_SYMBOLS = np.array([0 if code % 4 in (1, 2) else 1 + code // 4 * 2 + code % 4 // 3 for code in range(16)])
SYMBOLS = 9


class Step(NamedTuple):
    """An edit, its cost and the state it leads to."""

    edit: str
    cost: int
    state: int


def _steps(symbol: int, state: int) -> list[Step]:
    """What can be done with a turn in a state, in the order of the edits' letters; adding a turn before it isn't among them."""
    steps = [Step("D", DELETE, state)]
    if symbol:
        kind, extra = (symbol - 1) // 2, CUT_OFF if symbol % 2 == 0 else 0
        if kind + 1 == FOLLOWS[state] or (kind + 1 == SYSTEM and state == START):
            steps.append(Step("K", extra, kind + 1))
        steps.append(Step("R", REROLE + extra, FOLLOWS[state]))
    return steps


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs by state if turns may be added first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return costs


class Tables(NamedTuple):
    """By symbol and following vector: the vector before it and, by state, its edits. By block of symbols: the vector before it
    and, by state, the state after it. ends has, by state, the edits after the last turn."""

    before: list[list[int]]
    edits: list[list[list[list[Step]]]]
    block_before: np.ndarray
    block_after: np.ndarray
    ends: list[list[Step]]


def _choose(costs: list[int], options: list[list[Step]], behind: list[int]) -> list[list[Step]]:
    """For each state the cheapest edits, the least in letters among equals; an option without a letter adds nothing."""
    chosen = []
    for state in range(4):
        edits = []
        while True:
            ways = [*options[state], Step("I", INSERT, FOLLOWS[state])]
            fits = [w for w in ways if w.cost + (costs if w.edit == "I" else behind)[w.state] == costs[state]]
            best = min(fits)
            edits += [best] if best.edit else []
            if best.edit != "I":
                break
            state = best.state
        chosen.append(edits)
    return chosen


def tables() -> Tables:
    """The tables for single turns and for blocks of them. Vector 0 is the one behind the last turn."""
    stop = [[Step("", 0, START)], [], [], [Step("", 0, ASSISTANT)]]
    end = _with_inserts([0, 99, 99, 0])
    vectors, before, edits = [end], [[] for _ in range(SYMBOLS)], [[] for _ in range(SYMBOLS)]
    for behind in vectors:  # grows as new vectors turn up
        for symbol in range(SYMBOLS):
            options = [_steps(symbol, state) for state in range(4)]
            costs = _with_inserts([min(s.cost + behind[s.state] for s in steps) for steps in options])
            edits[symbol].append(_choose(costs, options, behind))
            least = [c - min(costs) for c in costs]
            if least not in vectors:
                vectors.append(least)
            before[symbol].append(vectors.index(least))
    one_before = np.array(before, np.uint8)
    one_after = np.array([[[way[-1].state for way in ways] for ways in row] for row in edits], np.uint8)
    block_before, block_after = one_before, one_after
    for _ in range(BLOCK - 1):  # put each symbol before all blocks so far
        inner = one_after[:, block_before]
        block_after = np.take_along_axis(np.broadcast_to(block_after, inner.shape), inner.astype(np.int64), 3).reshape(-1, *one_after.shape[1:])
        block_before = one_before[:, block_before].reshape(-1, len(vectors))
    return Tables(before, edits, block_before, block_after, _choose(end, stop, [0, 99, 99, 0]))


def _blocks(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Codes of the whole blocks, and the symbols that are left after them."""
    whole = len(symbols) // BLOCK * BLOCK
    return (symbols[:whole].reshape(-1, BLOCK).astype(np.int64) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist(), symbols[whole:].tolist()


def trace(t: Tables, symbols: np.ndarray, behind: int = 0, state: int = START) -> list[list[Step]]:
    """Each turn's edits, given the vector behind the last turn and the state before the first."""
    blocks, rest = _blocks(symbols)
    borders = [behind]
    for symbol in reversed(rest):
        borders[0] = t.before[symbol][borders[0]]
    for block in reversed(blocks):
        borders.append(int(t.block_before[block, borders[-1]]))
    borders = [*borders[-2::-1], behind] if blocks else [behind]  # the vector behind each block and behind the rest
    found, values = [], symbols.tolist()
    for n, border in enumerate(borders):
        part = values[n * BLOCK:(n + 1) * BLOCK]
        inner = [border]
        for symbol in part[:0:-1]:
            inner.append(t.before[symbol][inner[-1]])
        for symbol, vector in zip(part, reversed(inner), strict=False):
            found.append(t.edits[symbol][vector][state])
            state = found[-1][-1].state
    return found


def sum_up(t: Tables, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector behind some turns: the vector before them and, by state before them, the state after them."""
    blocks, rest = _blocks(symbols)
    before = np.arange(len(t.before[0]))
    after = np.broadcast_to(np.arange(4), (len(before), 4))
    ones = np.array(t.before), np.array([[[way[-1].state for way in ways] for ways in row] for row in t.edits])
    for codes, (one_before, one_after) in ((rest, ones), (blocks, (t.block_before, t.block_after))):
        for code in reversed(codes):
            after = np.take_along_axis(after, one_after[code, before].astype(np.int64), 1)
            before = one_before[code, before]
    return before, after


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(conversation, places, turns' codes) of each conversation in a task's sorted rows."""
    held: list[tuple] = []
    joined = lambda: (held[0][0], *(np.concatenate([h[i] for h in held]) for i in (1, 2)))
    for batch in batches:
        conversation, place, code = (c.to_numpy() for c in batch.columns)
        cuts = [0, *(np.flatnonzero(np.diff(conversation)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b and held and held[0][0] != conversation[a]:
                yield joined()
                held = []
            if a < b:
                held.append((int(conversation[a]), place[a:b], code[a:b]))
    if held:
        yield joined()


def _borders(codes: DataFrame) -> dict[int, tuple]:
    """For each piece of a conversation that is spread over tasks, by its first place: the vector behind it, the state and the
    code before it, and whether it is the last. Only a task's first and last conversations can be spread."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        t = tables()
        for piece in _pieces(batches):
            first, last = first or piece, piece
        for conversation, places, codes in [first, last][first is last:] if first else []:
            before, after = sum_up(t, CODE_SYMBOLS[codes])
            yield pa.RecordBatch.from_pylist([{"conversation": conversation, "place": int(places[0]), "last": int(codes[-1]),
                                               "before": before.tolist(), "after": after.ravel().tolist()}])

    rows = codes.mapInArrow(outer, "conversation long, place long, last long, before array<long>, after array<long>").collect()
    pieces: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r.place):  # two for each task at most
        pieces.setdefault(row.conversation, []).append(row)
    borders = {}
    for spread in pieces.values():
        behind = [0]
        for row in reversed(spread[1:]):
            behind.insert(0, row.before[behind[0]])
        state, previous = START, None
        for row, vector in zip(spread, behind, strict=True):
            borders[row.place] = (vector, state, previous, row is spread[-1])
            state, previous = row.after[vector * 4 + state], row.last
    return borders


def _fault(text: str) -> Column:
    """The place in FAULTS of a text's own fault."""
    solid = F.rtrim(F.col(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(solid == "", 1).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits of all conversations in (conv_id, turn, role, text) rows.

    Turns follow each other by turn (null first), then role and text; null roles and texts are empty. A role counts by its
    initial. Returns conv_id, place and step (which order the edits), edit (K keep, R change role, D delete, I add), cost, the
    role and text that the turn has now (those of deleted turns as they were), fault (blank, duplicate or truncated) and illegal
    (the turn's role can't follow the one before). Rows with edit D aren't part of the repaired conversation.
    Repeated rows are duplicates. A conversation may hold any share of all turns.
    """
    shared_dir(turns.sparkSession)
    parts = default_partitions(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Tasks get ranges of turns; a text's beginning is enough to spread the rows of one turn.
    rows = (rows.repartitionByRange(parts, "conv_id", "turn", "role", F.substring("text", 1, 40))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()).checkpoint())
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("conv_id", said).agg(F.min("place").alias("first")).select("first")
    kind = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) * F.length(F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    fault = F.when((_fault("text") != 1) & F.col("first").isNull(), 2).otherwise(_fault("text"))
    codes = (rows.join(first, F.col("place") == F.col("first"), "left").select("conv_id", "place", (kind * 4 + fault).cast("int").alias("code"))
               .repartitionByRange(parts, "place").sortWithinPartitions("place").checkpoint())
    borders = _borders(codes)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["at", "step", "edit", "cost", "new_role", "fault", "illegal"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
        t, out = tables(), []

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

        for _, places, codes in _pieces(batches):
            behind, state, previous, last = borders.get(int(places[0]), (0, START, None, True))
            edits = trace(t, CODE_SYMBOLS[codes], behind, state)
            for place, code, steps in zip(places.tolist(), codes.tolist(), edits, strict=True):
                illegal = previous is not None and (previous // 4, code // 4) not in ((0, 1), (1, 2), (2, 1))
                for n, step in enumerate(steps):
                    own = step.edit != "I"
                    out.append((place, n, step.edit, step.cost, ROLES[step.state] if step.edit in "IR" else None,
                                FAULTS[code % 4] if own else None, illegal and own))
                previous = code
            if last:
                for n, step in enumerate(t.ends[edits[-1][-1].state], len(edits[-1])):
                    out.append((int(places[-1]), n, step.edit, step.cost, ROLES[step.state], None, False))
            if len(out) > 10_000:
                yield batch()
                out.clear()
        if out:
            yield batch()

    edits = codes.mapInArrow(edit, "at long, step int, edit string, cost long, new_role string, fault string, illegal boolean")
    return rows.join(edits, F.col("place") == F.col("at")).select(
        "conv_id", "place", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "fault", "illegal")


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults by kind, illegal turns, cost, the edits' letters (audit) and a digest of the repaired turns.

    The digest runs over ``role:text`` of the turns, joined by line breaks. It needs a conversation's turns one after another, so
    one task reads them, but it holds only one batch of them at a time.
    """
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        current, counts, audit, sha, empty = None, {}, [], None, True
        result = lambda: {"conv_id": current, **counts, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if sha:
                        done.append(result())
                    current, counts, audit, sha, empty = row["conv_id"], dict.fromkeys(names, 0), [], hashlib.sha256(), True
                if row["fault"]:
                    counts[row["fault"]] += 1
                counts["illegal"] += row["illegal"]
                counts["cost"] += row["cost"]
                audit.append(row["edit"])
                if row["edit"] != "D":
                    sha.update(f"{'' if empty else chr(10)}{row['role']}:{row['text']}".encode())
                    empty = False
            yield pa.RecordBatch.from_pylist(done, schema)
        if sha:
            yield pa.RecordBatch.from_pylist([result()], schema)

    columns = ", ".join(f"{n} long" for n in names)
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInArrow(digest, f"conv_id long, {columns}, audit string, repaired_sha256 string"))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps): how many turn numbers are missing between a conversation's first and last; null turns don't count."""
    numbers = turns.groupBy("conv_id", "turn").agg(F.count("*").alias("n"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
