"""Approximate nearest neighbours by largest inner product, with multiprobe hashing.

Each table projects vectors onto a few random normal directions and cuts the
projections into cells of equal width. A query visits the cells that hold
vectors in the order in which they are likely to hold neighbours: the nearer it
lies to a cell's border, the sooner that cell's turn. What all tables find is
ranked by the exact inner product. Vectors of similar length form a band that
is scaled by its own longest, so a few long vectors don't press the others
together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsight.llm.components import written

BLOCK = 1 << 14
BAND = 1.25  # lengths in a band differ by this factor at most


class Hashes:
    """Random directions and shifts of all tables, for vectors that are scaled so that none is longer than 1."""

    def __init__(self, size: int, tables: int, directions: int, width: float, seed: int = 5):
        random = np.random.default_rng(seed)
        self.axes = random.normal(size=(size + 1, tables, directions)) / width
        self.shifts = random.random((tables, directions))
        self.digits = 1024 ** np.arange(directions)[::-1]

    def _places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.tensordot(np.column_stack([vectors, last]), self.axes, 1) + self.shifts

    def own(self, vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """Vectors x tables: the cells of indexed vectors, each scaled by the longest of its band. A last coordinate
        makes all equally long, so that the largest inner product in a band is the smallest distance.
        Cells that are next to each other in the first direction get close numbers."""
        scaled = vectors / longest[:, None]
        last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        return ((np.floor(self._places(scaled, last)).astype(np.int64) + 512) * self.digits).sum(-1)

    def probed(self, vectors: np.ndarray, table: int, cells: np.ndarray, counts: np.ndarray, probes: int,
               enough: int) -> tuple[np.ndarray, np.ndarray]:
        """How many of a table's filled cells each query visits, and these cells: the nearest probes, and more until they hold enough vectors."""
        places = self._places(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors)))[:, table]
        corners = cells[:, None] // self.digits % 1024 - 512
        away = np.zeros((len(vectors), len(cells)))
        for place, corner in zip(places.T, corners.T, strict=True):
            beyond = place[:, None] - corner
            away += np.maximum(0, np.maximum(-beyond, beyond - 1)) ** 2
        likeliest = np.argsort(away, axis=1, kind="stable")
        before = np.cumsum(counts[likeliest], axis=1) - counts[likeliest]
        visited = (np.arange(len(cells)) < probes) | (before < enough)
        return visited.sum(1), cells[likeliest[visited]]


def best_matches(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's best vectors other than itself; ties go to the smaller id."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ vectors.T
        scores[query_ids[at:at + 256, None] == ids] = -np.inf
        cut = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(scores), -np.finfo(float).max)
        for i, row in enumerate(scores):
            near = np.flatnonzero((row >= cut[i] - 1e-9 * max(1, abs(cut[i]))) & (row > -np.inf))
            exact = (vectors[near] * queries[at + i]).sum(1, dtype=np.longdouble).astype(float)  # the same wherever a row lies
            order = np.lexsort((ids[near], -exact))[:top]
            found.append((np.full(len(order), query_ids[at + i]), ids[near][order], exact[order]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.compute.list_flatten(column).to_numpy().astype(float)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, top: int = 20, key: str = "vec_id", vector: str = "embedding",
                       tables: int = 5, directions: int = 4, width: float = 1.5, probes: int = 20) -> DataFrame:
    """Each query's top vectors by inner product, itself excepted: query_id, rank, vec_id, score.

    Both tables have unique integer keys. Null, zero or non-finite vectors, and those with null
    components or another length than most, take no part. A cell with many
    vectors is searched in parts, so no cell is cut short.
    """
    number = F.col(vector).cast("array<double>")
    usable = (F.forall(number, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
              & F.exists(number, lambda x: x != 0))
    clean = lambda df: df.select(F.col(key).cast("long").alias("id"), number.alias("vector")).where(usable)
    length = F.greatest(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.lit(1e-150))
    band = F.round(F.log(F.least(length, F.lit(1e150))) / math.log(BAND)).cast("int")
    sizes = (clean(vectors).groupBy(F.size("vector").alias("size"), band.alias("band")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
             .groupBy("size").agg(F.sum("n").alias("n"), F.collect_list(F.struct("band", "longest")).alias("bands")))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    spark = vectors.sparkSession
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashes, longest = Hashes(usual["size"], tables, directions, width), dict(usual["bands"])
    alike = lambda df: clean(df).where(F.size("vector") == usual["size"])

    def own_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scales = np.array([longest[b] for b in batch.column(2).to_pylist()])
                codes = hashes.own(_matrix(pa.chunked_array([batch.column(1)])), scales)
                yield pa.record_batch([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=["id", "vector", "band", "cells"])

    index = alike(vectors).withColumn("band", band).mapInArrow(own_cells, "id long, vector array<double>, band int, cells array<long>")
    index = index.select("id", "vector", "band", F.posexplode("cells").alias("table", "cell"))

    # A table's bands, and in them the cells, lie one after another in blocks of about BLOCK vectors; a large cell spans several.
    filled = index.groupBy("table", "band", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("table").orderBy("band", "cell")) - F.col("n")
    filled = written(filled.withColumn("before", before), "cells")
    block = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), F.col("n"))) / BLOCK)
    index = index.join(filled, ["table", "band", "cell"]).select("table", block.alias("block"), "id", "vector")

    # Vectors of length 1 reach few cells, so the list of filled ones stays short however many vectors there are.
    held = filled.groupBy("table", "cell").agg(F.sum("n").alias("n")).orderBy("table", "cell").toPandas()
    held = [(t, rows["cell"].to_numpy(), rows["n"].to_numpy()) for t, rows in held.groupby("table")]

    def probed_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                asking = _matrix(pa.chunked_array([part.column(1)]))
                for table, cells, counts in held:
                    visits, codes = hashes.probed(asking, table, cells, counts, probes, top + 1)  # the query may be among them
                    found = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(visits)], pa.int32()), pa.array(codes))
                    yield pa.record_batch([part.column(0), pa.array(np.full(len(part), table), pa.int32()), found], names=["id", "table", "cells"])

    asked = alike(queries).mapInArrow(probed_cells, "id long, table int, cells array<long>").select("id", "table", F.explode("cells").alias("cell"))
    span = F.sequence(F.floor(F.col("before") / BLOCK), F.floor((F.col("before") + F.col("n") - 1) / BLOCK))
    visits = (asked.join(filled, ["table", "cell"])
              .select("id", "table", F.explode(span).alias("block")).distinct())
    crowds = written(visits.groupBy("table", "block").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "crowds")
    visits = visits.join(crowds, ["table", "block"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    visits = visits.join(clean(queries), "id").select("table", "block", "part", "id", "vector")
    index = index.join(crowds, ["table", "block"]).select(
        "table", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", "vector")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(held) and len(asking):
            found = best_matches(held["id"].to_numpy(), _matrix(held["vector"]), asking["id"].to_numpy(), _matrix(asking["vector"]), top)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    place = ["table", "block", "part"]
    found = index.groupBy(*place).cogroup(visits.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector (by id) among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
