"""Keep a cleaned table by month and rewrite only the months that a corrected export changes.

A store is a folder with the rows of the months that its refresh wrote, and a list of all current
months with the folder that holds each. Unchanged months stay in the folders of earlier refreshes, so a failed refresh harms nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsight import schema as S

MONTHS = "booking_month date, rows long, sum decimal(38,0), mixed decimal(38,0), folder string"


def _months(rows: DataFrame) -> DataFrame:
    """Rows and fingerprint of each month; the order of rows doesn't matter, but repeats do."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in S.CLEAN_NAMES]
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in S.CLEAN_NAMES))
    total = lambda *seed: F.sum(F.xxhash64(*seed, nulls, *cells).cast("decimal(38,0)"))
    return rows.groupBy("booking_month").agg(F.count(F.lit(1)).alias("rows"), total().alias("sum"), total(F.lit("again")).alias("mixed"))


def refresh_months(spark: SparkSession, rows: DataFrame, target: str, stored: str | None = None) -> DataFrame:
    """Write the months of cleaned rows that differ from the store ``stored`` to the new folder ``target``, which is then the current store.

    Returns booking_month (null for rows without a time), stored_rows, new_rows and changed for every month of either.
    """
    rows = rows.select(*S.CLEAN_NAMES, F.trunc(F.to_date("booking_ts"), "MM").alias("booking_month"))
    old = spark.read.parquet(f"{stored}/months") if stored else spark.createDataFrame([], MONTHS)
    old = {r.booking_month: r for r in old.collect()}  # one row for each month, like the next
    new = {r.booking_month: r for r in _months(rows).collect()}
    same = lambda month: month in old and month in new and old[month][1:4] == new[month][1:4]
    changed = [month for month in new if not same(month)]
    known = [month for month in changed if month is not None]
    wanted = F.coalesce(F.col("booking_month").isin(known) if known else F.lit(False), F.lit(None in changed))
    rows.where(wanted).write.partitionBy("booking_month").parquet(f"{target}/rows")
    current = [(*r, f"{target}/rows" if month in changed else old[month].folder) for month, r in new.items()]
    spark.createDataFrame(current, MONTHS).write.parquet(f"{target}/months")
    report = [(month, old[month].rows if month in old else 0, new[month].rows if month in new else 0, not same(month)) for month in old.keys() | new.keys()]
    return spark.createDataFrame(report, "booking_month date, stored_rows long, new_rows long, changed boolean")


def read_months(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned rows of a store."""
    found = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in S.CLEAN_COLUMNS))
    folders: dict[str, list] = {}
    for row in spark.read.parquet(f"{store}/months").collect():
        folders.setdefault(row.folder, []).append(row.booking_month)
    for folder, months in folders.items():
        month = F.col("booking_month").cast("date")
        held = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(None in months))
        found = found.unionByName(spark.read.parquet(folder).where(held).select(S.CLEAN_NAMES))
    return found
