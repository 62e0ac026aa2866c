"""Cleaning of the raw booking export: typing, quarantine and rule checks.

One projection turns the all-text export into typed rows; a second filter
splits off completed bookings without a fare. Both branches come from the
same lazy plan, and the rule checks are one aggregate pass over it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.sources import sinks, tables


def typed_bookings(raw: DataFrame) -> DataFrame:
    """Typed, cleaned rows of the export; every input row is kept.

    Missing tokens ('null', '') become null first, so the literal text never
    reaches a cast; ids lose their quotes; the timestamp is parsed strictly;
    numbers that do not parse become null.
    """
    m = {c: E.missing_to_null(c) for c in S.RAW_COLUMNS}
    out = {
        "booking_id": E.strip_quotes(m["booking_id"]),
        "customer_id": E.strip_quotes(m["customer_id"]),
        "booking_ts": E.parse_booking_ts(m["booking_date"], m["booking_time"]),
        "date_str": m["booking_date"],
        "time_str": m["booking_time"],
    }
    for raw_name, name in S.TEXT_COLUMNS.items():
        out[name] = m[raw_name]
    for raw_name, name in S.DOUBLE_COLUMNS.items():
        out[name] = E.to_double(m[raw_name])
    for raw_name, name in S.FLAG_COLUMNS.items():
        out[name] = E.to_flag(m[raw_name])
    return raw.select(*[out[n].cast(t).alias(n) for n, t in S.CLEAN_COLUMNS])


def is_quarantined(df: DataFrame | None = None) -> Column:
    """Completed bookings without a fare (null-safe: never null)."""
    return F.coalesce((F.col("booking_status") == S.COMPLETED) & F.col("booking_value").isNull(),
                      F.lit(False))


def kept_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(~is_quarantined())


def quarantined_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(is_quarantined())


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Cleaned bookings with quarantined rows removed."""
    return kept_rows(typed_bookings(raw))


def validation_checks(typed: DataFrame, expected_rows: int = 150000) -> DataFrame:
    """Rule checks over typed rows before quarantine, one row per check.

    Every check is a conditional count in a single aggregate; duplicate ids
    come from a grouped count that is combined map-side first.
    """
    status = F.col("booking_status")
    non_revenue = status.isin(*S.NON_REVENUE_STATUSES)
    counts = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        E.count_where(F.col("booking_ts").isNull()).alias("unparsed_timestamp"),
        E.count_where(status.isNotNull() & ~status.isin(*S.STATUSES)).alias("unknown_status"),
        *[E.count_where(non_revenue & F.col(c).isNotNull()).alias(f"value_on_non_revenue_{c}")
          for c in ("booking_value", "ride_distance", "payment_method")],
        E.count_where(F.col("avg_vtat").isNull()
                      & ~F.coalesce(status == S.NO_DRIVER_FOUND, F.lit(False))
                      ).alias("vtat_null_not_no_driver"),
        E.count_where(is_quarantined()).alias("quarantined"),
    )
    dup = (typed.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0))
                .cast("long").alias("violations"))
           .select(F.lit("duplicate_booking_id").alias("check"), "violations"))
    names = ["row_count", "unparsed_timestamp", "unknown_status",
             "value_on_non_revenue_booking_value", "value_on_non_revenue_ride_distance",
             "value_on_non_revenue_payment_method", "vtat_null_not_no_driver", "quarantined"]
    wide = counts.select(
        F.abs(F.col("rows") - F.lit(expected_rows)).cast("long").alias("row_count"),
        *[F.col(n).cast("long") for n in names[1:]],
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    rows = wide.selectExpr(f"stack({len(names)}, {stacked}) as (check, violations)")
    return rows.unionByName(dup).select(
        "check",
        F.when(F.col("check") == "quarantined", "remove").otherwise("warn").alias("severity"),
        "violations",
    )


class SourceChangedError(RuntimeError):
    """The export changed while it was being cleaned."""


@dataclass
class CleanRun:
    cleaned_path: str
    quarantine_path: str
    checks_path: str
    rebuilt: bool


def run_clean(spark: SparkSession, source_path: str, out_dir: str, *,
              force_rebuild: bool = False, expected_rows: int = 150000,
              fmt: str | None = None) -> CleanRun:
    """Clean an export into ``out_dir`` (cleaned/, quarantine/, checks/).

    An existing cleaned table is reused unless ``force_rebuild``. The export
    is fingerprinted before and after the work is planned and computed; if
    it changed, nothing is written and ``SourceChangedError`` is raised.
    Results go to staging folders first and are only then written to their
    final place, so a changed source never leaves partial output.
    """
    out_dir = out_dir.rstrip("/")
    run = CleanRun(f"{out_dir}/cleaned", f"{out_dir}/quarantine", f"{out_dir}/checks", False)
    if not force_rebuild and sinks.table_exists(spark, run.cleaned_path):
        return run
    before = tables.fingerprint(tables.read_raw_bookings(spark, source_path, fmt)).first()
    typed = typed_bookings(tables.read_raw_bookings(spark, source_path, fmt))
    stage = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    try:
        sinks.write_table(typed, stage)
        after = tables.fingerprint(tables.read_raw_bookings(spark, source_path, fmt)).first()
        if tuple(before) != tuple(after):
            raise SourceChangedError(f"{source_path} changed during the run")
        staged = spark.read.parquet(stage)
        sinks.write_table(quarantined_rows(staged), run.quarantine_path)
        sinks.write_table(validation_checks(staged, expected_rows), run.checks_path)
        sinks.write_table(kept_rows(staged), run.cleaned_path)  # last: its presence means that all is there
    finally:
        sinks.remove_own(spark, stage)
    run.rebuilt = True
    return run


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows written by ``run_clean``; no rows when absent."""
    from pyspark.sql import types as T
    fields = [T.StructField(n, _spark_type(t)) for n, t in S.CLEAN_COLUMNS]
    return sinks.read_optional(spark, path, T.StructType(fields))


def _spark_type(name: str):
    from pyspark.sql import types as T
    return {"string": T.StringType(), "double": T.DoubleType(), "tinyint": T.ByteType(),
            "timestamp_ntz": T.TimestampNTZType()}[name]
