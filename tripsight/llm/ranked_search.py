"""Rank documents for many queries by shared terms, scoring equal documents once.

A query sees of a document only how often it holds the queries' terms, and how
long it is. So documents are reduced to these counts (their bag), and
documents with the same bag and length factor form a class. Every class is scored
once for all queries; only the best classes are expanded into their documents.

Terms are longest runs of 0-9, A-Z, a-z and characters beyond ASCII, with A-Z
as a-z. They are compared by 64-bit hashes, which collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsight.llm.components import filter_bits, hash_filter, maybe_held, written
from tripsight.llm.words import text_blocks, word_hashes

BLOCK_TERMS = 1 << 20  # terms of the queries that are scored in one pass over the classes
BLOCK_SCORES = 1 << 18  # scores that a task holds at a time
BAG = ["factor", "terms", "counts"]


def _gaps() -> np.ndarray:
    gaps = np.arange(256) < 128
    gaps[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
    return gaps


def query_terms(queries: DataFrame, item: str, text: str) -> DataFrame:
    """(item, term) for every distinct term of every query; an item that has several rows has the terms of all."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_blocks(batch.column(1)):
                hashes, first = word_hashes(data, offsets, _gaps())
                found += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["item", "terms"])

    rows = queries.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(terms, "item long, terms array<long>").select("item", F.explode("terms").alias("term")).distinct()


def term_bags(docs: DataFrame, wanted: bytes) -> DataFrame:
    """(doc, length, terms, counts) of (doc, text) rows: all terms counted, and the wanted ones with their counts, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, gaps = filter_bits(wanted), _gaps()
        for batch in batches:
            lengths, sizes, terms, counts = [], [], [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                hashes, first = word_hashes(data, offsets, gaps)
                hits = np.flatnonzero(maybe_held(bits, hashes))
                row, term = np.searchsorted(first, hits, "right") - 1, hashes[hits].view(np.int64)
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                begins = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])]) if len(row) else row
                lengths.append(np.diff(first))
                sizes.append(np.bincount(row[begins], minlength=len(offsets) - 1))
                terms.append(term[begins])
                counts.append(np.diff(np.r_[begins, len(row)]))
            if not lengths:
                continue
            ends = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int64())) for x in (terms, counts)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(lengths), pa.int64()), *lists], names=["doc", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc long, length long, terms array<long>, counts array<long>")


def bag_classes(bags: DataFrame, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """Documents in classes of equal bag and length factor, named by their smallest document; most documents of each.

    Rows meet by the bag's hash and are then compared in full. Only a class's first document keeps the bag.
    Each task passes on most documents of a class, so a class may hold any share of them.
    """
    factor = F.lit(50) + F.expr(f"(50 * length * {n_docs}L) div {max(n_terms, 1)}L")
    rows = bags.where(F.size("terms") > 0).select("doc", factor.alias("factor"), "terms", "counts")
    same = Window.partitionBy(F.xxhash64(*BAG), *BAG).orderBy("doc")
    rows = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most)
    rows = rows.withColumn("class", F.min("doc").over(same))
    first = [F.when(F.col("place") == 1, F.col(c)).alias(c) for c in BAG]
    return written(rows.select("class", "doc", *first), "classes")


def best_classes(classes: DataFrame, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, most: int) -> DataFrame:
    """(item, class, score) of each task's best classes for a block of queries, given as (item, term, weight) sorted by term."""
    names, column = np.unique(items, return_inverse=True)

    def best(rows: list[np.ndarray]) -> list[np.ndarray]:
        """Of (column, class, score) rows the most highest-scoring ones of each column, ties to the smaller class."""
        order = np.lexsort((rows[1], -rows[2], rows[0]))
        rows = [r[order] for r in rows]
        place = np.arange(len(order)) - np.searchsorted(rows[0], rows[0])
        return [r[place < most] for r in rows]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bar, step = [np.zeros(0, np.int64)] * 3, np.ones(len(names), np.int64), max(1, BLOCK_SCORES // len(names))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                sizes = pa.compute.list_value_length(part.column(2)).to_numpy()
                term, count = (pa.compute.list_flatten(part.column(i)).to_numpy() for i in (2, 3))
                row = np.repeat(np.arange(len(part)), sizes)
                factor = part.column(1).to_numpy()[row]
                worth = 1_000_000_000 * count // (1000 * count + 20 * factor)
                low, high = (np.searchsorted(terms, term, side) for side in ("left", "right"))
                uses = high - low
                use = np.repeat(low - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                scores = np.zeros(len(part) * len(names), np.int64)
                np.add.at(scores, np.repeat(row, uses) * len(names) + column[use], np.repeat(worth, uses) * weights[use])
                found = np.flatnonzero(scores.reshape(-1, len(names)) >= bar)
                new = [found % len(names), part.column(0).to_numpy()[found // len(names)], scores[found]]
                kept = best([np.concatenate(x) for x in zip(kept, new, strict=True)])
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(names)) == most)
                bar[full] = kept[2][np.searchsorted(kept[0], full, "right") - 1]  # lower scores can't enter any more
        yield pa.record_batch([pa.array(x, pa.int64()) for x in (names[kept[0]], *kept[1:])], names=["item", "class", "score"])

    return classes.where("factor IS NOT NULL").select("class", *BAG).mapInArrow(score, "item long, class long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", item: str = "item_id",
                     text: str = "text") -> DataFrame:
    """Each query's most highest-scoring documents: item, rank (from 1), key and score.

    A term that df of N documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))). A document that has it tf
    times gets that weight times 10**9 tf div (1000 tf + 20 m), where m is 50 for an empty document and 100 for one of mean
    length. Scores are sums over the query's distinct terms; equal scores rank by key, and a score of 0 isn't returned.
    Documents without terms, null texts among them, count nowhere; keys are integers without nulls or repeats.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = written(query_terms(queries, item, text), "query-terms")
    bags = written(term_bags(docs, hash_filter(asked, "term")), "bags")
    total = bags.where("length > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total.docs) + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight")
    asked = written(asked.join(held, "term").select("item", "term", weight), "weighed-terms")
    classes = bag_classes(bags, total.docs, total.terms, most)
    blocks, found = -(-asked.count() // BLOCK_TERMS), None
    for block in range(blocks):  # a block of queries is small enough for every task
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("term", "item").toArrow()
        if not len(rows):
            continue
        part = best_classes(classes, *(rows.column(c).to_numpy() for c in ("item", "term", "weight")), most)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, class long, score long")
    rank = lambda *order: F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), *order))
    top = found.withColumn("place", rank("class")).where(F.col("place") <= most).drop("place")
    ranked = top.join(classes.select("class", "doc"), "class").withColumn("rank", rank("doc")).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


def rank_for_benchmark(spark, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item: item_id, rank, doc_id and score."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ranked_documents(read("documents"), read("benchmark"))
