"""Writers for cleaned tables, feature stores, quarantine and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tripsight.session import scratch_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table, optionally partitioned (e.g. by booking month)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder and read them back, so that they needn't be computed again for every pass."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# Quotes inside cells are doubled, and spaces around text are kept.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str) -> None:
    """Write a report table as CSV with a header row, in place of an earlier version."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report that ``write_report`` wrote; nulls, empty text and line breaks come back as they were."""
    # An unquoted empty cell is null; a null mark that no text holds keeps quoted empty text apart from it.
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(path)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write (a _SUCCESS marker)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
