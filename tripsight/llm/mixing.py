"""Mix document sources to target weights by thresholds on a hash of the document key.

A source's budget is met by whole copies of it and, for the rest, by the
documents whose hash lies below a threshold. Thresholds come from histograms
of words by source and hash bucket; only the bucket in which the budget ends
is split further, so nothing is sorted. A larger budget keeps all that a
smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsight.llm.components import written

LEVEL_BITS = 12
HASH_BITS = 3 * LEVEL_BITS


def word_count(text: str) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Add each source's target to (source, source_size) rows.

    Sources by code point, null last, take the weights in turn. Together they
    get share times all words; none gets more than repeats times its own, and
    what that leaves over goes to the others by weight. One row per source is
    ordered here, never documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1).cast("double"))
    ranked = ranked.withColumn("full_at", F.col("source_size") * repeats / F.col("weight"))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    whole, rest = Window.partitionBy(), rising.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum(F.col("source_size") * repeats).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(whole) * share - full) / F.sum("weight").over(rest)
    # Level: words per weight, if all sources before this one are full; it holds for the first that it doesn't fill.
    ranked = ranked.withColumn("level", F.when(level <= F.col("full_at"), F.struct(F.row_number().over(rising), level.alias("level"))))
    return ranked.withColumn("level", F.min("level").over(whole)["level"]).select(
        "source", "source_size",
        F.least(F.col("level") * F.col("weight"), (F.col("source_size") * repeats).cast("double")).alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Find for each source the whole copies and the hash below which documents get one copy more."""
    cuts = written(targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                      .otherwise(0)), "targets")
    open_ = cuts.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("within"),
                        (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"))
    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sized.join(open_.select("of", "within", "left"), sized["source"].eqNullSafe(open_["of"])
                            & (F.shiftright("hash", bits + LEVEL_BITS) == F.col("within"))).drop("within")
        bucket = F.shiftright("hash", bits).alias("within")
        sums = inside.groupBy("of", "left", bucket).agg(F.sum("size").alias("held"))
        upto = F.sum("held").over(Window.partitionBy("of").orderBy("within"))
        sums = sums.withColumn("below", upto - F.col("held")).where("below <= left AND left < below + held")
        open_ = written(sums.select("of", "within", (F.col("left") - F.col("below")).alias("left"), "held"), "cuts")
    nearest = F.col("within") + (F.col("left") * 2 > F.col("held")).cast("long")
    ends = open_.select("of", nearest.alias("below_hash"))
    return written(cuts.join(ends, cuts["source"].eqNullSafe(ends["of"]), "left").drop("of"), "cuts")


def sized_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return written(docs.select(F.col(key).alias(key), F.col(source).alias("source"), word_count(text).alias("size"),
                               _hash(key).alias("hash")), "sized")


def mixture_cuts(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Cuts for a mix of share times all words, with so many copies of a document at most."""
    return source_cuts(sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """All documents with copies, how often the mix takes each.

    A document's size is its number of words (0 for a null text), and a null
    source is a source of its own. Reruns give the same mix. A source's words
    miss its target by half a document at most, unless keys repeat.
    """
    cuts = mixture_cuts(sized_documents(docs, key, text, source), weights, share, repeats)
    mixed = apply_cuts(docs.withColumn("hash", _hash(key)), cuts, source)
    return mixed.select(*docs.columns, "copies")


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def apply_cuts(rows: DataFrame, cuts: DataFrame, source: str = "source") -> DataFrame:
    """Add source_size, target and copies to rows that have a source and a hash."""
    cuts = cuts.withColumnRenamed("source", "cut_source")
    below = F.coalesce(F.col("hash") < F.col("below_hash"), F.lit(False)).cast("long")
    joined = rows.join(cuts.withColumnRenamed("copies", "whole_copies"), rows[source].eqNullSafe(cuts["cut_source"]), "left")
    return joined.withColumn("copies", F.col("whole_copies") + below).drop("cut_source", "whole_copies", "below_hash")


def mix_documents(spark, data_dir: str) -> DataFrame:
    """Mix all documents at 150 % of their words, with weights 3, 1, 2 in turn and two copies at most.

    Returns doc_id, size, source_size, target (its source's) and taken, the words that the mix takes of it.
    """
    sized = sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", "source")
    mixed = apply_cuts(sized, mixture_cuts(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
