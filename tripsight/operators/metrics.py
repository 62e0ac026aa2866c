"""Grouped metrics: rates, shares, long-form dimension tables, top-n, quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsight.functions import expressions as E


def by_dimensions(df: DataFrame, dims: Mapping[str, str | Column], aggs: Sequence[Column],
                  *, value_col: str = "value", dim_col: str = "dimension") -> DataFrame:
    """Aggregate once per (dimension, value) for several dimensions in one pass.

    Each row is fanned out to one (dimension name, value as text) pair per
    dimension and a single grouped aggregate runs over the pairs; partial
    aggregation collapses the fan-out before the shuffle, so the source is
    scanned once. Null values are dropped.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias(dim_col), E.col(c).cast("string").alias(value_col))
        for name, c in dims.items()
    ])
    exploded = df.withColumn("_dim", F.explode(pairs)).withColumns({
        dim_col: F.col(f"_dim.{dim_col}"), value_col: F.col(f"_dim.{value_col}"),
    }).drop("_dim").filter(F.col(value_col).isNotNull())
    return exploded.groupBy(dim_col, value_col).agg(*aggs)


def share_of_total(count: str | Column, *, partition: Sequence[str] = (),
                   scale: float = 100.0) -> Column:
    """count / sum(count) over the (small, aggregated) frame x scale."""
    c = E.col(count)
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return E.safe_div(c, F.sum(c).over(w)) * F.lit(scale)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank",
          partition: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows by ``order`` (a total order), numbered 1..n.

    Without a partition this is a distributed take-ordered (each task keeps
    its n best), so only n rows per task move.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def exact_quantiles(c: str | Column, probs: Sequence[float]) -> Column:
    """Exact quantiles with linear interpolation (array, one per prob).

    For measures with few different values, such as minutes or days: Spark keeps
    a value -> count map per group in one task. For others use ``quantiles.distribution``.
    """
    return F.percentile(E.col(c), F.array(*[F.lit(float(p)) for p in probs]))


def equal_width_histogram(df: DataFrame, measures: Mapping[str, int], *,
                          first_bin: int = 1, low: str = "bin_low", high: str = "bin_high",
                          count: str = "count", mean: str | None = None) -> DataFrame:
    """Equal-width histograms of several measures, empty bins included.

    Bin b splits [min, max] into equal widths, holds lo <= x < hi and the
    maximum goes to the last bin; min = max puts everything in the first
    bin. Values are fanned out per measure, bounds come from one aggregate
    per measure, and the bin domain is generated per measure, so no join
    produces pairs beyond (measure, bin).
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
        for m in measures])).alias("_m")).select("_m.*").filter(F.col("x").isNotNull())
    nbins = F.create_map(*[v for m, b in measures.items() for v in (F.lit(m), F.lit(b))])
    bounds = stacked.groupBy("measure").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))
    width = (F.col("hi") - F.col("lo")) / nbins[F.col("measure")]
    # Rounding can put a value on an edge one bin off; compare it with the edges as they are returned.
    near = F.floor((F.col("x") - F.col("lo")) / width)
    near = (near + (F.col("x") >= F.col("lo") + (near + 1) * width).cast("int")
            - (F.col("x") < F.col("lo") + near * width).cast("int"))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(near.cast("int"), nbins[F.col("measure")] - 1))
    counts = (stacked.join(F.broadcast(bounds.select("measure", "lo", "hi")), "measure")
              .groupBy("measure", idx.alias("_b")).agg(F.count(F.lit(1)).alias(count)))
    domain = bounds.select("measure", "lo", "hi", "mean", F.explode(
        F.sequence(F.lit(0), nbins[F.col("measure")] - 1)).alias("_b"))
    out = domain.join(counts, ["measure", "_b"], "left")
    w = (F.col("hi") - F.col("lo")) / nbins[F.col("measure")]
    cols = [F.col("measure"), (F.col("_b") + first_bin).cast("int").alias("bin"),
            (F.col("lo") + F.col("_b") * w).alias(low),
            F.when(F.col("_b") == nbins[F.col("measure")] - 1, F.col("hi"))
             .otherwise(F.col("lo") + (F.col("_b") + 1) * w).alias(high),
            F.coalesce(F.col(count), F.lit(0)).cast("long").alias(count)]
    if mean:
        cols.append(F.col("mean").alias(mean))
    return out.select(*cols)
