"""Score document quality by co-training a text classifier and a metadata classifier.

Each classifier sees one view of a document: its words, or its source,
language and length. Both start from labelled documents. In every round
each judges all documents and teaches the other with those that it is sure of. Such a
lesson is a count of features by judgement, so it comes from the whole corpus and has
a bounded size. In the end both are calibrated on labelled documents kept
aside, and their log-odds are added for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.llm.words import text_blocks, word_hashes

WORD_BUCKETS = 1 << 15
META_BUCKETS = 1 << 10


@dataclass
class View:
    """A linear classifier on a document's mean feature; calibrated, it gives log-odds."""

    weights: np.ndarray
    bias: float = 0.0

    def raw(self, rows: Rows) -> np.ndarray:
        return rows.dot(self.weights) + self.bias


@dataclass
class Rows:
    """Documents as feature buckets with shares, one after another; first has where each begins, and the end."""

    buckets: np.ndarray
    shares: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, lists: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        sizes = [len(b) for b, _ in lists]
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        return cls(join([b for b, _ in lists], np.int64), join([s for _, s in lists], float), np.r_[0, np.cumsum(sizes)].astype(int))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.r_[0.0, np.cumsum(weights[self.buckets] * self.shares)]
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_view(rows: Rows, target: np.ndarray, weight: np.ndarray, buckets: int, steps: int = 80, rate: float = 0.5,
             decay: float = 1e-5) -> View:
    """Weighted logistic regression by Adam over all rows at once; a feature's mean share scales its step."""
    view, owners = View(np.zeros(buckets)), rows.owners()
    m, v, total = np.zeros(buckets + 1), np.zeros(buckets + 1), weight.sum()
    for step in range(1, steps + 1):
        error = (_sigmoid(view.raw(rows)) - target) * weight / total
        slope = np.r_[np.bincount(rows.buckets, error[owners] * rows.shares, buckets) + decay * view.weights, error.sum()]
        m += 0.1 * (slope - m)
        v += 0.01 * (slope**2 - v)
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        view.weights -= move[:-1]
        view.bias -= 0.1 * move[-1]
    return view


def calibrated(parts: list[View], rows: Rows, target: np.ndarray) -> View:
    """Add up linear classifiers so that the sum gives the log-odds of labelled rows that they haven't learned from."""
    raw = np.column_stack([view.raw(rows) for view in parts])
    scale = np.where(raw.std(0) > 0, raw.std(0), 1)
    x, place = np.column_stack([raw / scale, np.ones(len(raw))]), np.zeros(len(parts) + 1)
    for _ in range(30):  # Newton's method
        p = _sigmoid(x @ place)
        inner = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(place))
        place -= np.linalg.solve(inner, x.T @ (p - target) + 1e-2 * place)
    slopes = place[:-1] / scale
    return View(sum(w * view.weights for w, view in zip(slopes, parts, strict=True)),
                float(sum(w * view.bias for w, view in zip(slopes, parts, strict=True)) + place[-1]))


def word_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's word buckets with their shares of its words."""
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        buckets = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
        for a, b in zip(first[:-1], first[1:], strict=True):
            found, counts = np.unique(buckets[a:b], return_counts=True)
            yield found, counts / max(1, b - a)


def metadata_buckets(columns: list[str], text: str) -> Column:
    """Buckets for the values of metadata columns (null is a value) and for the text's length by powers of 2."""
    size = F.floor(F.log2(F.coalesce(F.length(F.col(text)), F.lit(0)) + 1)).cast("string")
    values = [F.xxhash64(F.lit(c), F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))) for c in columns]
    return F.transform(F.array(*values, F.xxhash64(F.lit("size"), size)), lambda h: F.pmod(h, F.lit(META_BUCKETS)))


def _sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int) -> list:
    """About most labelled documents, chosen by a hash of the key, as word shares."""
    place = F.pmod(F.xxhash64(F.col(key), F.lit("quality")), F.lit(1_000_000)) / 1_000_000
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    share = most / max(known.count(), 1)
    some = known.where(place < share).withColumnRenamed(key, "labelled")
    chosen = docs.where(place < share).join(some, F.col(key) == F.col("labelled")).drop("labelled")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(word_shares(batch.column(3)))
            yield pa.record_batch([*batch.columns[:3], pa.array([b for b, _ in found], pa.list_(pa.int64())),
                                   pa.array([s for _, s in found], pa.list_(pa.float64()))], names=["id", "label", "meta", "words", "shares"])

    rows = chosen.select(F.col(key).cast("long").alias("id"), "label", "meta", F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.mapInArrow(shares, "id long, label int, meta array<long>, words array<long>, shares array<double>")
    return sorted(rows.collect(), key=lambda r: r.id * 0x9E3779B97F4A7C15 % 2**64)  # mixed, but the same each time


def _metadata_rows(metas: pa.Array) -> Rows:
    first = np.r_[0, np.cumsum(pa.compute.list_value_length(metas).to_numpy())].astype(int)
    return Rows(pa.compute.list_flatten(metas).to_numpy(), np.repeat(1 / np.diff(first), np.diff(first)), first)


def lessons(docs: DataFrame, views: tuple[View, View], sure: float = 2.0) -> tuple[View, View]:
    """What each view can learn from the other over all (text, meta) rows.

    A row that one view gives log-odds beyond sure counts for the other as an example. The weight of a feature is the
    logarithm of how much more often it comes with good examples than with bad ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2, WORD_BUCKETS)), np.zeros((2, META_BUCKETS))]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = Rows.of(list(word_shares(part.column(0)))), _metadata_rows(part.column(1))
                odds = [view.raw(r) for view, r in zip(views, rows, strict=True)]
                for total, own, other in zip(totals, rows, reversed(odds), strict=True):
                    example = np.where(np.abs(other) > sure, other > 0, -1)[own.owners()]
                    for kind in (0, 1):
                        total[kind] += np.bincount(own.buckets[example == kind], own.shares[example == kind], total.shape[1])
        for view, total in enumerate(totals):
            kind, bucket = np.nonzero(total)
            yield pa.record_batch([pa.array(np.full(len(kind), view)), pa.array(kind), pa.array(bucket), pa.array(total[kind, bucket])],
                                  names=["view", "kind", "bucket", "n"])

    found = docs.select("text", "meta").mapInArrow(count, "view long, kind long, bucket long, n double").groupBy("view", "kind", "bucket").agg(F.sum("n"))
    totals = [np.ones((2, WORD_BUCKETS)), np.ones((2, META_BUCKETS))]
    for view, kind, bucket, n in found.collect():  # no more rows than there are buckets, whatever the corpus
        totals[view][kind, bucket] += n
    return tuple(View(np.log(t[1] / t[1].sum()) - np.log(t[0] / t[0].sum())) for t in totals)


def co_train(sample: list, docs: DataFrame, rounds: int = 2) -> tuple[View, View] | None:
    """Train both views; None unless there are labels of both kinds. Every fourth labelled row only calibrates."""
    aside, learned = sample[::4], [r for i, r in enumerate(sample) if i % 4]
    if len({r.label > 0 for r in learned} & {r.label > 0 for r in aside}) < 2:
        return None
    kinds = [(lambda r: (np.array(r.words), np.array(r.shares)), WORD_BUCKETS),
             (lambda r: (np.array(r.meta), np.full(len(r.meta), 1 / len(r.meta))), META_BUCKETS)]
    target, kept = (np.array([float(r.label > 0) for r in rows]) for rows in (learned, aside))
    kept_rows = [Rows.of([of(r) for r in aside]) for of, _ in kinds]
    own = [fit_view(Rows.of([of(r) for r in learned]), target, np.ones(len(learned)), size) for of, size in kinds]
    views = tuple(calibrated([view], rows, kept) for view, rows in zip(own, kept_rows, strict=True))
    for _ in range(rounds):
        learnt = lessons(docs, views)
        views = tuple(calibrated([mine, new], rows, kept) for mine, new, rows in zip(own, learnt, kept_rows, strict=True))
    return views


def quality_scores(docs: DataFrame, labels: DataFrame, metadata: list[str], key: str = "doc_id", text: str = "text",
                   label: str = "quality", most: int = 2000) -> DataFrame:
    """Score every document from 0 to 1: key, text_score, metadata_score and score.

    The classifiers start from about most labelled documents and go on learning from all documents; repeated labels of a key
    count as the highest. Without labels of both kinds all scores are 0.5. Nulls are
    values like others; an empty text is judged by its metadata and the text view's bias.
    """
    docs = docs.select(F.col(key).alias(key), F.col(text).alias(text), metadata_buckets(metadata, text).alias("meta"))
    views = co_train(_sample(docs, labels, key, text, label, most), docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), "meta"))

    @F.arrow_udf("struct<text:double,metadata:double,score:double>")
    def judge(texts: pa.Array, metas: pa.Array) -> pa.Array:
        odds = np.zeros((2, len(texts)))
        if views and len(texts):
            odds[0] = views[0].raw(Rows.of(list(word_shares(texts))))
            odds[1] = views[1].raw(_metadata_rows(metas))
        return pa.StructArray.from_arrays([pa.array(_sigmoid(o)) for o in (odds[0], odds[1], odds.sum(0))], names=["text", "metadata", "score"])

    found = docs.select(key, judge(F.coalesce(F.col(text), F.lit("")), F.col("meta")).alias("found"))
    return found.select(key, F.col("found.text").alias("text_score"), F.col("found.metadata").alias("metadata_score"), "found.score")


def score_documents(spark, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones; keep is true from 0.5 on."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    scores = quality_scores(read("documents"), read("labels").select("doc_id", "quality"), ["source", "lang"])
    return scores.withColumn("keep", F.col("score") >= 0.5)
