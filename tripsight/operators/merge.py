"""Keep one current row per booking while exports that repeat or correct bookings keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsight import schema as S


def current_bookings(rows: DataFrame) -> DataFrame:
    """The latest version of each booking, copied whole from one row; rows without a booking id are left out.

    The latest booking time wins. Ties go to the larger value in the first column that differs,
    and null is smaller than any value. So the order of rows and of merges doesn't matter.
    Few bookings repeat, so rows are dealt out by booking before they are sorted and compared, not sorted twice.
    """
    others = [c for c in S.CLEAN_NAMES if c not in ("booking_id", "booking_ts")]
    return (rows.where("booking_id IS NOT NULL").repartition("booking_id").groupBy("booking_id")
                .agg(F.max(F.struct("booking_ts", *others)).alias("row"))
                .select("booking_id", "row.*").select(S.CLEAN_NAMES))


def merge_export(spark: SparkSession, export: DataFrame, target: str, stored: str | None = None) -> DataFrame:
    """Merge cleaned rows into the table that an earlier merge wrote to ``stored`` and write the result to ``target``.

    ``target`` must be a new folder: it gets ``bookings``, and in ``without_id`` the export's
    rows that name no booking. The earlier table stays as it is, so a failed merge can simply be run again.
    """
    export.where("booking_id IS NULL").write.parquet(f"{target}/without_id")
    rows = export.select(S.CLEAN_NAMES)
    if stored is not None:
        rows = rows.unionByName(spark.read.parquet(f"{stored}/bookings"))
    current_bookings(rows).write.parquet(f"{target}/bookings")
    return spark.read.parquet(f"{target}/bookings")
