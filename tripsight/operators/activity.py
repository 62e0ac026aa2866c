"""Active customers by day, week and month from stored daily sketches.

A day's sketch tells how many different customers booked, and sketches of several days can be
merged. So a new day costs only its own bookings, however long the span that is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 15  # a relative error of about 0.5 % (one standard deviation)


def add_days(bookings: DataFrame, path: str) -> None:
    """Add the bookings' days to the table of daily sketches under path; bookings must not be added twice."""
    rows = bookings.where("customer_id IS NOT NULL AND booking_ts IS NOT NULL")
    rows.groupBy(F.to_date("booking_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")).write.mode("append").parquet(path)


def rolling_active(spark: SparkSession, path: str) -> DataFrame:
    """For every day from the first to the last: its bookings, and the customers active on it and in the 7 and 30 days that end with it.

    A day whose bookings came in several parts is put together here.
    """
    days = spark.read.parquet(path).groupBy("day").agg(F.sum("bookings").alias("bookings"), F.hll_union_agg("customers").alias("customers"))
    spans = days.select("bookings", "customers", "day", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("age", "until"))
    within = lambda age: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < age, F.col("customers")))), F.lit(0)).cast("long")
    found = spans.groupBy("until").agg(F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("bookings"))), F.lit(0)).alias("bookings"),
                                       *(within(age).alias(f"active_{age}d") for age in (1, 7, 30)))
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return calendar.join(found, F.col("day") == F.col("until"), "left").select("day", *map(none, ["bookings", "active_1d", "active_7d", "active_30d"]))
