"""Join documents whose sets of word runs have a high Jaccard similarity.

Members of a set are hashed into groups; the members counted by group make the
set a point, and the sum of two points' coordinate minima bounds the members
that the sets can share. R-trees over the points find the pairs whose bound
suffices, and only these are compared in full.

One tree over a whole corpus would prune nothing: single counts of unrelated
texts differ less than near copies may. So sets are first brought together by
an exact rule. If two sets differ in at most d members and all members are
dealt into more than d blocks, some block is the same in both. Blocks become
join keys, sets that share keys form a neighbourhood, and each neighbourhood,
cut into parts of bounded size, gets its own trees. Members that very many
texts share, such as notices and licence lines, are left out of the blocks, or
they would draw unrelated texts together. Leaving the same members out of two
sets can't make them differ in more, so the rule stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsight.llm.components import (connected_components, filter_bits, hash_filter, maybe_held, with_possible_match,
                                      written)
from tripsight.llm.words import mix, shingle_sets

GROUPS = 64
FANOUT = 16
PART_MEMBERS = 1 << 20
COMMON = 50
COUNTED_MEMBERS = 1 << 22


class SizeClass(NamedTuple):
    """Set sizes from low to below high; how many members a linked larger set can differ in, and the blocks."""

    low: int
    high: int
    differing: int
    blocks: int


def size_classes(percent: int) -> list[SizeClass]:
    """Classes of sizes that grow by half, with more blocks than differing members.

    A few blocks more make it rare that a set fills too few of them.
    """
    classes, low = [], 1
    while low < 2**31:
        high = max(low + 1, low * 3 // 2)
        differing = (high - 1) * (100 - percent) // percent
        blocks = differing + 1
        while blocks < 2 * differing:
            empty = blocks * math.exp(-low / blocks)
            if blocks - empty - 2.5 * math.sqrt(empty) >= differing + 0.8:
                break
            blocks += 1 + blocks // 64
        classes.append(SizeClass(low, high, differing, blocks))
        low = high
    return classes


def _blocks(members: np.ndarray, blocks: int, place: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each block's members, and which blocks have any."""
    block = ((members >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    halves = [np.bincount(block, half.astype(np.float64), blocks).astype(np.uint64)
              for half in (members & np.uint64(2**32 - 1), members >> np.uint64(32))]
    places = np.arange(blocks, dtype=np.uint64) + np.uint64(place << 40)
    return mix(halves[0] + (halves[1] << np.uint64(32)) + mix(places)), np.bincount(block, minlength=blocks) > 0


def block_keys(members: np.ndarray, rare: np.ndarray, classes: list[SizeClass], percent: int) -> np.ndarray:
    """Keys of which two linked, different sets share one at least; rare are the members that aren't common.

    A set has keys for its own size class and for those of smaller sets that it can be linked with.
    """
    keys = [np.zeros(0, np.uint64)]
    for k in range(len(classes) - 1, -1, -1):
        low, high, differing, blocks = classes[k]
        if low > len(members) or not differing:
            continue
        if (high - 1) * 100 < percent * len(members):
            break
        found, filled = _blocks(rare, blocks, k)
        keys.append(found[filled])
        if filled.sum() <= differing:  # these may all differ; sets of which this is true meet by all their members
            found, filled = _blocks(members, blocks, k + len(classes))
            keys.append(found[filled] if filled.sum() > differing else found)  # an empty block may be the only equal one
    return np.concatenate(keys)


def common_members(docs: DataFrame, words: int) -> bytes:
    """A bit filter of the word runs that about COMMON different texts or more share.

    Runs are counted over all texts. Each task drops, after every COUNTED_MEMBERS
    of them, those that fewer than three texts had, so that only the frequent ones are shuffled.
    """

    def tally(runs: np.ndarray) -> pa.RecordBatch:
        runs.sort()  # in place: this is the largest thing that a task holds
        often = np.unique(runs[2:][runs[2:] == runs[:-2]])
        n = np.searchsorted(runs, often, "right") - np.searchsorted(runs, often)
        return pa.record_batch([pa.array(often.view(np.int64)), pa.array(n, pa.int64())], names=["run", "n"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held, seen = np.empty(COUNTED_MEMBERS, np.uint64), 0, set()
        for batch in batches:
            for members in shingle_sets(batch.column(0), words):
                name = int(members.sum(dtype=np.uint64))
                if name in seen:  # equal sets count once
                    continue
                seen.add(name)
                while len(members):
                    some = members[:COUNTED_MEMBERS - held]
                    runs[held:held + len(some)] = some
                    held, members = held + len(some), members[len(some):]
                    if held == COUNTED_MEMBERS:
                        yield tally(runs)
                        held, seen = 0, set()
        yield tally(runs[:held])

    counts = docs.select("text").mapInArrow(frequent, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return hash_filter(counts.where(F.col("n") >= COMMON), "run")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since results can be larger than texts."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _name(members: np.ndarray) -> int:
    """A set's name, which equal sets share."""
    return int(mix(np.array([mix(members).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].view(np.int64))


def _points(sets: list[np.ndarray]) -> np.ndarray:
    """Members counted by group; the hash's top bits name the group."""
    return np.array([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)


class CountTree:
    """An R-tree over points: levels of boxes, each of which holds FANOUT boxes or points of the level below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(points) > FANOUT:
            cuts = np.arange(0, len(points), FANOUT)
            points, sizes = np.maximum.reduceat(points, cuts), np.minimum.reduceat(sizes, cuts)
            self.levels.append((points, sizes))

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Places of the points whose sets can share enough members with the given one."""
        found = np.arange(len(self.levels[-1][0]))
        for k in range(len(self.levels) - 1, -1, -1):
            points, sizes = self.levels[k]
            bound = np.minimum(points[found], point).sum(1)
            found = found[bound * (100 + percent) >= percent * (sizes[found] + size)]
            if k:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[k - 1][0])]
        return found


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links do.

    With sets on two sides (0 and 1) only pairs across are looked at; pairs already connected aren't.
    """
    sizes = np.array([len(s) for s in sets])
    points = _points(sets)
    order = np.lexsort((points.argmax(1), sizes))
    tree = CountTree(points[order], sizes[order])
    label, links, crossing = np.arange(len(sets)), [], side.any() and not side.all()
    for i in range(len(sets)):
        if crossing and side[i]:
            continue
        near = order[tree.near(points[i], sizes[i], percent)]
        near = near[side[near] == 1] if crossing else near[near > i]
        for j in near:
            if label[i] != label[j]:
                a, b = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
                place = np.searchsorted(b, a)
                shared = int((b[np.minimum(place, len(b) - 1)] == a).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of percent or more.

    A document's set holds its distinct runs of so many words (A-Z as a-z), or
    its whole word sequence if that is shorter. Documents without words, null
    texts among them, are linked with nothing. Returns one row per input row:
    key, n_shingles (the set's size) and component_id (the smallest key that
    links lead to, its own included). Keys must be integers without nulls;
    other columns are ignored. No link is missed; copies cost no comparisons.
    """
    classes = size_classes(percent)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    common = common_members(docs, words)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, names = [], []
            for members in shingle_sets(batch.column(1), words):
                sizes.append(len(members))
                names.append(_name(members) if len(members) else None)
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                                  names=["key", "n", "set"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits(common)
        seen: set[int] = set()  # equal sets in a task need their keys once
        for batch in _slices(batches):
            names, keys = [], []
            for members in shingle_sets(batch.column(0), words):
                name = _name(members)
                if name in seen or not len(members):
                    continue
                rare = members[~maybe_held(bits, members)]
                names.append(name)
                keys.append(block_keys(members, rare, classes, percent).view(np.int64))
                seen.add(name)
                if len(seen) > 200_000:
                    seen.clear()
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], names=["set", "keys"])

    rows = written(docs.mapInArrow(named, "key long, n long, set long"), "sets")
    same = Window.partitionBy("block")
    # Keys take as much room as the texts, so they go straight into the shuffle and are never stored besides.
    met = (docs.select("text").mapInArrow(keyed, "set long, keys array<long>").select("set", F.explode("keys").alias("block"))
           .withColumn("first", F.min("set").over(same)).where("set != first").select("set", "first").distinct())
    around = connected_components(met, "set", "first")

    sets = rows.where("set is not null").groupBy("set").agg(F.min("key").alias("key"), F.first("n").alias("n"))
    near = sets.join(around, sets["set"] == around["node"]).select("set", "key", "n", F.col("component").alias("around"))
    links = _links(docs, near, words, percent)
    found = connected_components(links)
    named = sets.join(found, sets["set"] == found["node"], "left").select(
        "set", "key", F.coalesce("component", "set").alias("component"))
    named = written(named, "sets")
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.select("set", "component").join(least, "component").select(F.col("set").alias("named"), "component_id")
    return rows.join(named, rows["set"] == named["named"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Search each neighbourhood by pairs of parts of about PART_MEMBERS set members; (a, b) are set names."""
    run = Window.partitionBy("around").orderBy("n", "set").rowsBetween(Window.unboundedPreceding, -1)
    members = written(members.withColumn("part", F.floor(F.coalesce(F.sum(F.col("n") + 256).over(run), F.lit(0)) / PART_MEMBERS)),
                      "members")
    parts = members.groupBy("around", "part").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = parts.alias("a"), parts.alias("b")
    tasks = a.join(b, (F.col("a.around") == F.col("b.around")) & (F.col("a.part") <= F.col("b.part"))
                   & (F.col("a.most") * 100 >= F.col("b.least") * percent))
    tasks = tasks.select(F.col("a.around").alias("around"), F.col("a.part").alias("low"), F.col("b.part").alias("high"),
                         F.explode(F.array_distinct(F.array("a.part", "b.part"))).alias("part"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(5), words)], pa.binary())
            yield pa.record_batch([*batch.columns[:5], sets], names=["around", "low", "high", "part", "set", "members"])

    docs = with_possible_match(docs, "key", members, "key", "near").where("near").drop("near")
    searched = members.join(tasks, ["around", "part"]).select("key", "around", "low", "high", "part", "set")
    texts = docs.join(searched, "key").select("around", "low", "high", "part", "set", "text")
    texts = texts.mapInArrow(hashed, "around long, low long, high long, part long, set long, members binary")

    def search(group: pa.Table) -> pa.Table:
        names = group.column("set").to_numpy()
        sets = [np.frombuffer(m, np.uint64) for m in group.column("members").to_pylist()]
        side = (group.column("part").to_numpy() != group.column("low").to_numpy()).astype(int)
        links = np.array(linked_pairs(sets, side, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    return texts.groupBy("around", "low", "high").applyInArrow(search, "a long, b long")


def document_components(spark, data_dir: str) -> DataFrame:
    """Components of the documents by runs of three words and a similarity of 90 %."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
