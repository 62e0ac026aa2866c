"""Find benchmark items whose text reappears in documents, also in another order.

Runs of a few words are hashed on the way through a text (Karp-Rabin). Items
and documents that share such a run are compared by greedy string tiling: the
longest common passage of words not yet marked is marked in both, again and
again, so passages count wherever they stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsight.llm.components import filter_bits, hash_filter, maybe_held, written
from tripsight.llm.words import run_hashes, text_blocks, word_hashes


def tiles(doc: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(place in doc, place in item, length) of the passages of equal word hashes, longest first."""
    ours, theirs = run_hashes(doc, shortest), run_hashes(item, shortest)
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
    count = high - low
    at = np.repeat(np.arange(len(ours)), count)
    to = order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    line = np.lexsort((at, at - to))
    at, to = at[line], to[line]
    begins = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(to) != 1)]) if len(at) else at
    lengths = np.diff(np.r_[begins, len(at)]) + shortest - 1
    waiting = [(-int(n), int(at[b]), int(to[b])) for b, n in zip(begins, lengths, strict=True)]
    heapq.heapify(waiting)
    in_doc, in_item, found = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    while waiting:
        n, i, j = heapq.heappop(waiting)
        taken = in_doc[i:i - n] | in_item[j:j - n]
        if not taken.any():
            in_doc[i:i - n] = in_item[j:j - n] = True
            found.append((i, j, -n))
        elif not taken.all():  # what is left of it waits for its turn
            edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))
            for a, b in zip(edges[::2], edges[1::2], strict=True):
                if b - a >= shortest:
                    heapq.heappush(waiting, (int(a - b), i + int(a), j + int(a)))
    return found


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        yield from (words[a:b] for a, b in zip(first[:-1], first[1:], strict=True))


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5, key: str = "doc_id",
                 item: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers the given share or more.

    Words are compared without regard to A-Z and a-z; passages of fewer than
    shortest words don't count, so shorter items and null texts match nothing. Returns
    key, item, item_words, matched_words, coverage and tiles (doc:item:length
    in words, longest first), one row per pair. Repeated keys share a row, with their highest coverage.

    A bit filter of fixed size passes over all texts; only documents that may share
    a run with an item go on. The shared runs are then joined, whatever the benchmark's size.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(text).alias("item_text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(run_hashes(w, shortest)).view(np.int64) for w in _words(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["item", "runs"])

    seeds = written(items.mapInArrow(runs, "item long, runs array<long>").select("item", F.explode("runs").alias("run")), "seeds")
    packed = hash_filter(seeds, "run")

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filter_bits(packed)
        for batch in batches:
            rows, found = [], []
            for start, data, offsets in text_blocks(batch.column(1)):
                words, first = word_hashes(data, offsets)
                signed = run_hashes(words, shortest).view(np.int64)
                hits = np.flatnonzero(maybe_held(known, signed))
                row = np.searchsorted(first, hits, "right") - 1
                inside = hits + shortest <= first[row + 1]
                for r in np.unique(row[inside]):
                    rows.append(start + int(r))
                    found.append(np.unique(signed[hits[inside & (row == r)]]))
            if rows:
                yield pa.record_batch([*(c.take(pa.array(rows)) for c in batch.columns), pa.array(found, pa.list_(pa.int64()))],
                                      names=["key", "text", "runs"])

    suspects = written(docs.mapInArrow(suspected, "key long, text string, runs array<long>"), "suspects")
    pairs = suspects.select("key", F.explode("runs").alias("run")).join(seeds, "run").select("key", "item").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ours, theirs in zip(_words(batch.column(2)), _words(batch.column(3)), strict=True):
                found = tiles(ours, theirs, shortest)
                rows.append((len(theirs), sum(t[2] for t in found), ",".join(f"{i}:{j}:{n}" for i, j, n in found)))
            n, matched, found = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([*batch.columns[:2], pa.array(n, pa.int64()), pa.array(matched, pa.int64()), pa.array(found, pa.string())],
                                  names=["key", "item", "item_words", "matched_words", "tiles"])

    compared = pairs.join(suspects.select("key", "text"), "key").join(items, "item").select("key", "item", "text", "item_text")
    compared = compared.mapInArrow(compare, "key long, item long, item_words long, matched_words long, tiles string")
    covered = compared.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= coverage)
    best = covered.groupBy("key", "item").agg(F.max(F.struct("coverage", "item_words", "matched_words", "tiles")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.item_words", "best.matched_words",
                       "best.coverage", "best.tiles")


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """All documents that contain half of a benchmark item or more, with the item and the passages."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
