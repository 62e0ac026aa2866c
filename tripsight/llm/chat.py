"""Format conversations as training sequences that hold shared beginnings once.

Conversations are put in the order of their turns' hashes, which is the
depth-first order of the tree of all beginnings. Consecutive ones fill a
sequence up to a bounded length. In it a turn that several conversations share
is written once; every turn knows the positions its tokens continue from and
the intervals of itself and the turns before it, which are all it may attend to.
Turns that follow each other in the sequence share an interval.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. In texts a backslash goes into every ``<|``, and one more where there are some.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsight.llm.tokens import load_encoding, vocabulary_path

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
SEQUENCE = """tokens array<int>, positions array<int>,
    turns array<struct<start:int,end:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>,
    conversations array<struct<conv_id:long,turn:int>>"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


class Sequence:
    """One training sequence that grows by conversations in depth-first order."""

    def __init__(self):
        self.tokens, self.positions, self.turns, self.conversations = [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and their places in turns

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: list[tuple[list[int], int, int]]) -> None:
        """encoded: for each turn that isn't shared its tokens and where the trained text begins and ends in them."""
        del self.path[len(turns) - len(encoded):]
        for turn, (tokens, low, high) in zip(turns[len(self.path):], encoded, strict=True):
            before = self.turns[self.path[-1][1]]["attends"] if self.path else []
            start, depth = len(self.tokens), sum(a["end"] - a["start"] for a in before)
            end = start + len(tokens)
            follows = bool(before) and before[-1]["end"] == start
            attends = [*before[:-1], {"start": before[-1]["start"], "end": end}] if follows else [*before, {"start": start, "end": end}]
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": end, "loss_start": start + low, "loss_end": start + high, "attends": attends})
            self.tokens += tokens
            self.positions += range(depth, depth + len(tokens))
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> dict:
        return {k: getattr(self, k) for k in ("tokens", "positions", "turns", "conversations")}


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, max_tokens: int = 8192,
                       max_conversations: int = 1024) -> DataFrame:
    """Training sequences of all conversations in (conv_id, turn, role, text) rows.

    Turns follow each other by turn, then role and text; rows that repeat stay. Null roles and texts
    count as empty. A conversation longer than max_tokens has a sequence of its own; it
    is never cut. Returns tokens, positions, turns (token intervals, trained text,
    intervals to attend to) and conversations (with each one's last turn).
    """
    vocabulary = vocabulary or vocabulary_path()
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(said)).alias("said"))
    path = F.array_join(F.transform("said", lambda t: F.substring(F.sha2(F.concat_ws("\n", t["role"], t["text"]), 256), 1, 16)), "")
    whole = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary, (START, END))
        start, end = (encoding.encode_single_token(mark) for mark in (START, END))
        schema = pa.schema([("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
                            ("turns", pa.list_(pa.struct([*((k, pa.int32()) for k in ("start", "end", "loss_start", "loss_end")),
                                                          ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))),
                            ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))])

        def encode(turn: tuple[str, str]) -> tuple[list[int], int, int]:
            head = [start, *encoding.encode_ordinary(_header(turn[0]))]
            text = encoding.encode_ordinary(escape(turn[1]))
            trained = len(text) if turn[0] == TRAINED_ROLE else 0
            return [*head, *text, end, *encoding.encode_ordinary("\n")], len(head), len(head) + trained

        current = Sequence()
        for batch in batches:
            for conv_id, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                turns = [(t["role"], t["text"]) for t in said]
                new = [encode(turn) for turn in turns[current.shared(turns):]]
                if current.conversations and (len(current.tokens) + sum(len(t[0]) for t in new) > max_tokens
                                              or len(current.conversations) >= max_conversations):
                    yield pa.RecordBatch.from_pylist([current.row()], schema)
                    current, new = Sequence(), [encode(turn) for turn in turns]
                current.add(conv_id, turns, new)
        if current.conversations:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return whole.select("conv_id", "said").mapInArrow(pack, SEQUENCE)


def read_conversation(sequence: dict, turn: int, encoding) -> tuple[str, list[tuple[str, str]], str]:
    """A conversation's formatted text, its turns and its trained text, from the tokens that its last turn attends to."""
    places = sequence["turns"][turn]["attends"]
    text = encoding.decode([t for p in places for t in sequence["tokens"][p["start"]:p["end"]]])
    turns = [(_role(m[1]), unescape(m[2])) for m in re.finditer(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)]
    at = lambda place: bisect_left(sequence["turns"], place, key=lambda t: t["start"])
    said = [t for p in places for t in sequence["turns"][at(p["start"]):at(p["end"])]]
    trained = [sequence["tokens"][t["loss_start"]:t["loss_end"]] for t in said]
    return text, turns, "".join(unescape(encoding.decode(part)) for part in trained)


def audit_sequences(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read every conversation back from its sequence and digest what it says and what is trained.

    Returns conv_id, n_turns, turns_sha256 (over role and text, a line break after each), loss_chars,
    loss_sha256 and formatted_chars, to compare with the source.
    """
    vocabulary = vocabulary or vocabulary_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary, (START, END))
        sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            for sequence in batch.to_pylist():
                rows = []
                for conversation in sequence["conversations"]:
                    text, turns, trained = read_conversation(sequence, conversation["turn"], encoding)
                    rows.append((conversation["conv_id"], len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                                 len(trained), sha(trained), len(text)))
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))

    return sequences.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                        "formatted_chars long")
