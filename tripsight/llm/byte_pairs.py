"""Byte-level byte-pair encoding and decoding by replaying a vocabulary's merges over many words at once.

A text is cut where white space begins, and the pieces into words by the vocabulary's pattern.
Equal pieces and equal words are encoded once. All words of one length that are new to a task are merged side by side: each step
applies the next merge of every word, and only the pairs on either side of a merged place are looked up anew.
Very long words would take too many such steps. For them an index from each pair's
rank to the places where the pair stands is built, and merges are applied in rank order to all their places.

Each task keeps its own index: one over the whole corpus would have every word of
every text shuffled to find its tokens, which costs far more than encoding a common word once a task.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.llm.tokens import PRE_TOKENS, vocabulary_path

NEW_WORDS = 1 << 16  # words merged at a time
KNOWN_CHARS = 1 << 22  # characters of words and pieces whose tokens a task keeps
LONG_WORD = 64  # bytes of a word from which on the index is faster
NO_PAIR = np.int64(1 << 62)  # ranks behind every merge
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what the vocabularies' pattern takes for white space
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall  # where white space begins, a word always ends


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file's tokens with their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_tokens(path: str) -> dict[int, bytes]:
    """A vocabulary file's tokens by id."""
    return {rank: token for token, rank in load_ranks(path).items()}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[bytes]]:
    """The tokens of each word.

    In each word the pair with the lowest rank is merged first, and of equal pairs the leftmost. A word that is a
    token as a whole stays whole. Every single byte must be a token.
    """
    rank_of = ranks.get
    single = [bytes([byte]) for byte in range(256)]
    # By place, from 1 on: its part of a word, the places before and after it in the word (or 0), and the rank of its pair with the next.
    parts, before, after, due = [b""], [0], [0], [None]
    index: dict[int, list[int]] = defaultdict(list)
    begins = []
    for word in words:
        begin = len(parts)
        begins.append(begin)
        pieces = [word] if word in ranks else [single[byte] for byte in word]
        parts += pieces
        before += [0, *range(begin, begin + len(pieces) - 1)]
        after += [*range(begin + 1, begin + len(pieces)), 0]
        due += [*map(rank_of, map(add, pieces, pieces[1:])), None]
    for place, rank in enumerate(due):
        if rank is not None:
            index[rank].append(place)
    waiting = list(index)
    heapify(waiting)
    while waiting:
        rank = heappop(waiting)
        places = sorted(index.pop(rank))
        for n, place in enumerate(places, 1):
            if due[place] != rank:  # a neighbour was merged first
                continue
            gone, left = after[place], before[place]
            merged = parts[place] = parts[place] + parts[gone]
            right = after[place] = after[gone]
            due[gone] = due[place] = None
            if right:
                before[right] = place
                new = due[place] = rank_of(merged + parts[right])
                if new in index:
                    index[new].append(place)
                elif new is not None:
                    index[new] = [place]
                    heappush(waiting, new)
            if left:
                new = due[left] = rank_of(parts[left] + merged)
                if new in index:
                    index[new].append(left)
                elif new is not None:
                    index[new] = [left]
                    heappush(waiting, new)
            if waiting and waiting[0] < rank and n < len(places):  # a new pair comes before the rest of these
                index[rank] = places[n:]
                heappush(waiting, rank)
                break
    found = []
    for place in begins:
        tokens = []
        while place:
            tokens.append(parts[place])
            place = after[place]
        found.append(tokens)
    return found


class Merges:
    """A vocabulary's merges in a form in which many pairs are looked up at once."""

    def __init__(self, ranks: dict[bytes, int]):
        rank_of = ranks.get
        made = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = rank_of(token[:i]), rank_of(token[i:])
                if left is not None and right is not None:
                    made[left << 32 | right] = rank
        self.pairs = np.array([*sorted(made), NO_PAIR])
        self.made = np.array([*map(made.__getitem__, sorted(made)), NO_PAIR])
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, NO_PAIR if they don't merge."""
        pairs = left << 32 | right
        places = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[places] == pairs, self.made[places], NO_PAIR)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The token ids, as little-endian 32-bit integers, of words that aren't tokens as a whole.

        In each word the pair with the lowest rank is merged first, and of equal pairs the leftmost.
        """
        found, by_length = [b""] * len(words), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, some in by_length.items():
            # A column for each word, a row for each part or pair. As each step merges one pair of every word, all keep the same length.
            parts = self.single[np.frombuffer(b"".join([words[i] for i in some]), np.uint8)].reshape(-1, length).T
            due, home = self.of(parts[:-1], parts[1:]), np.array(some)
            while len(home):
                place = due.argmin(axis=0)
                rank = due[place, np.arange(len(home))]
                if (ended := rank == NO_PAIR).any():
                    ids, size = parts[:, ended].T.astype("<u4").tobytes(), 4 * len(parts)
                    for n, i in enumerate(home[ended].tolist()):
                        found[i] = ids[n * size:(n + 1) * size]
                    parts, due, home, place, rank = parts[:, ~ended], due[:, ~ended], home[~ended], place[~ended], rank[~ended]
                word, row = np.arange(len(home)), np.arange(len(parts) - 1)[:, None]
                parts = np.where(row > place, parts[1:], parts[:-1])
                parts[place, word] = rank
                due = np.where(row[:-1] > place, due[1:], due[:-1])
                for at in (place - 1, place):  # the pairs on either side of the merged place
                    held = (at >= 0) & (at < len(due))
                    at, column = at[held], word[held]
                    due[at, column] = self.of(parts[at, column], parts[at + 1, column])
        return found


class Encoder:
    """Encodes texts one after another and keeps the tokens of words and pieces that it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PRE_TOKENS):
        import regex

        self.ranks, self.split, self.known, self.held = ranks, regex.compile(pattern).findall, {}, 0
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.merges = Merges(ranks)

    def _merge(self, words: list[str]) -> None:
        short, long = {}, {}
        for word in words:
            coded = word.encode()
            if coded in self.ids:
                self.known[word] = self.ids[coded]
            else:
                (short if len(coded) < LONG_WORD else long)[word] = coded
        self.known.update(zip(short, self.merges.replay([*short.values()]), strict=True))
        for word, tokens in zip(long, replay_merges([*long.values()], self.ranks), strict=True):
            self.known[word] = b"".join(map(self.ids.__getitem__, tokens))

    def _learn(self, pieces: set[str]) -> None:
        if self.held > KNOWN_CHARS:
            self.known.clear()
            self.held = 0
        new = list(pieces.difference(self.known))
        words = [self.split(piece) for piece in new]
        unmet = list({word for some in words for word in some}.difference(self.known))
        for i in range(0, len(unmet), NEW_WORDS):
            self._merge(unmet[i:i + NEW_WORDS])
        known = self.known.__getitem__
        self.known.update([(piece, b"".join(map(known, some))) for piece, some in zip(new, words, strict=True)])
        self.held += sum(map(len, new)) + sum(map(len, unmet))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        pieces = [_PIECES(text) for text in texts]
        self._learn(set().union(*pieces))
        known = self.known.__getitem__
        return [b"".join(map(known, some)) for some in pieces]


def _few(texts: pa.Array, most: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in lists of about most characters, at least one in each; null is an empty text."""
    some, held = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        held += len(some[-1])
        if held >= most:
            yield some
            some, held = [], 0
    yield some


def token_ids(text: str, vocabulary: str) -> Column:
    """A text column's token ids as array<int>; null and empty texts have none. Special tokens are plain text."""
    task: list[Encoder] = []  # filled in each task

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not task:
            task.append(Encoder(load_ranks(vocabulary)))
        parts, ends = [], [0]
        for some in _few(texts):
            found = task[0].encode(some)
            ends += [len(ids) // 4 for ids in found]
            parts.append(np.frombuffer(b"".join(found), "<i4"))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(ends), pa.int32()), pa.array(np.concatenate(parts), pa.int32()))

    return encode(F.col(text))


def _lists(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a list column in a row, and where each list begins, with the end."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    return pa.compute.list_flatten(ids).to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(sizes)].astype(int)


def decoded_bytes(ids: str, vocabulary: str) -> Column:
    """The bytes that an array of token ids stands for; null ids give none."""
    task: list[dict[int, bytes]] = []

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        if not task:
            task.append(load_tokens(vocabulary))
        flat, first = _lists(lists)
        return pa.array([b"".join(map(task[0].__getitem__, flat[a:b].tolist())) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())

    return decode(F.col(ids))


def token_digests(ids: Column, vocabulary: str) -> Column:
    """For arrays of token ids how many there are, and SHA-256 digests of the ids (as little-endian unsigned 32-bit integers)
    and of the bytes that they decode to."""
    task: list[dict[int, bytes]] = []

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(lists: pa.Array) -> pa.Array:
        if not task:
            task.append(load_tokens(vocabulary))
        flat, first = _lists(lists)
        coded, decoded = [], []
        for a, b in zip(first[:-1], first[1:], strict=True):
            coded.append(hashlib.sha256(flat[a:b].astype("<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(b"".join(map(task[0].__getitem__, flat[a:b].tolist()))).hexdigest())
        return pa.StructArray.from_arrays([pa.array(np.diff(first), pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every text; rows and other columns stay as they are."""
    return docs.withColumn(ids, token_ids(text, vocabulary))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, and digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = token_digests(token_ids("text", vocabulary_path()), vocabulary_path())  # both run in one pass over the texts
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
