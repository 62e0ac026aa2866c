"""Readers for the booking export, the zone lookup and ride requests.

The export is read with a declared all-text schema and no type inference,
from Parquet or from RFC-4180 CSV (doubled quotes inside quoted cells).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsight import schema as S

BOOKINGS = "ride_bookings"
ZONES = "location_zones"
REQUESTS = "ride_requests"

ZONES_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("zone", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("drop_location", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("est_distance_km", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_bookings(spark: SparkSession, path: str, fmt: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Raw booking export with every column as text.

    ``fmt`` is 'parquet' or 'csv'; by default it follows the file suffix.
    With ``line_breaks``, CSV cells in quotes may hold line breaks, but each file is read by one task.
    Set it to False for large CSV files without such cells, which many tasks can then share.
    A missing path raises Spark's PATH_NOT_FOUND error.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read.schema(S.RAW_SCHEMA)
    if fmt == "csv":
        df = (reader.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", line_breaks).csv(path))
    else:
        df = reader.parquet(path)
    return df.select(*S.RAW_COLUMNS)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Place -> zone lookup (one row per place)."""
    return spark.read.schema(ZONES_SCHEMA).parquet(path).select("location", "zone")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Ride requests to score."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_bookings(spark, table_path(data_dir, BOOKINGS))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONES))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, REQUESTS))


def fingerprint(raw: DataFrame) -> DataFrame:
    """Order-independent 64-bit fingerprint of a table's multiset of rows.

    Each row is hashed with xxhash64 over a null bitmap plus every cell
    (so a null differs from empty text and a value cannot move between
    columns unnoticed); row hashes are summed exactly as decimals and reduced
    modulo 2**64. The sum is split across tasks and files like any other
    aggregate, so row order and file layout do not matter, while a changed
    cell, row or repeat count changes the result.
    """
    cols = raw.columns
    null_bits = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(cols)),
                    F.lit(0).cast("long"))
    row_hash = F.xxhash64(null_bits, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    total = raw.agg(F.count(F.lit(1)).alias("row_count"),
                    F.sum(row_hash.cast("decimal(38,0)")).alias("_s"))
    two64 = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    two63 = F.lit(str(2 ** 63)).cast("decimal(38,0)")
    m = F.pmod(F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,0)")), two64)
    signed = F.when(m >= two63, m - two64).otherwise(m).cast("long")
    return total.select("row_count", signed.alias("fingerprint"))
