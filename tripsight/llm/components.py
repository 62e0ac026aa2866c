"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsight.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


FILTER_BITS = 1 << 23


def with_possible_match(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str, flag: str) -> DataFrame:
    """Add a flag that is true for all rows whose key is in wanted, and for few others.

    The wanted keys are hashed into a bit filter. It has FILTER_BITS / 64 rows at
    most, so it is broadcast whatever the tables' sizes, and wide rows
    that aren't wanted needn't be shuffled. With very many keys it only becomes less selective.
    """
    bit = lambda name: F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    held = wanted.select(bit(wanted_key).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("filter_place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("filter_mask"))
    rows = rows.withColumn("filter_bit", bit(key))
    joined = rows.join(F.broadcast(held), F.floor(F.col("filter_bit") / 64) == F.col("filter_place"), "left")
    return joined.withColumn(flag, F.expr("coalesce(shiftrightunsigned(filter_mask, cast(filter_bit % 64 AS int)) & 1, 0) = 1")).drop(
        "filter_bit", "filter_place", "filter_mask")


def hash_filter(hashes: DataFrame, name: str) -> bytes:
    """A bit filter over a column of 64-bit hashes, small enough for every task whatever their number."""
    places = F.explode(F.array(F.pmod(name, F.lit(FILTER_BITS)), F.pmod(F.shiftright(name, 32), F.lit(FILTER_BITS)))).alias("bit")
    mask = F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))")
    held = hashes.select(places).groupBy(F.floor(F.col("bit") / 64).alias("place")).agg(mask.alias("mask")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)  # there are no more places than these
    bits[[r.place for r in held]] = [r.mask for r in held]
    return bits.tobytes()


def filter_bits(packed: bytes) -> np.ndarray:
    """A filter's bits, ready for look-ups."""
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool)


def maybe_held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that the filter holds, and for few others."""
    signed = hashes.view(np.int64)
    return bits[signed % FILTER_BITS] & bits[(signed >> 32) % FILTER_BITS]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link; a component is named by its smallest node.

    Each pass ties the neighbours of every node to the smallest one known
    nearby, first the larger and then the smaller neighbours, until all links
    of a component lead straight to its smallest node. Passes grow with the
    logarithm of a component's length. Minima are combined before the shuffle
    and joined back, so a node with very many links isn't held in one task.
    """
    edges = links.select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
    edges = written(edges.where("high != low").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("near"))
        least = least.select("high", F.least("high", "near").alias("near"))
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("near").alias("low"))
        edges = larger.where("high != low").distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("near"))
        smaller = edges.join(least, "high").where("low != near").select(F.col("low").alias("high"), F.col("near").alias("low"))
        edges = written(smaller.union(least.select("high", "near")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
