"""Continuous cleaning, hourly counts and wait alerts over booking export files as they arrive.

All jobs read new files with the declared all-text schema and keep their
progress in a checkpoint folder. Output is written per micro-batch into a
folder named by the batch id with overwrite, so a batch that is re-run
after a restart replaces its own earlier partial output: no row is lost
or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.operators import clean as C
from tripsight.sources import sinks


def read_export_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of raw export rows from Parquet files arriving under ``path``.

    ``path`` is a folder that receives files; a single file is watched
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def clean_batch_writer(out_dir: str):
    """foreachBatch function: append cleaned, quarantined and check rows of one batch."""
    out_dir = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = C.typed_bookings(batch).persist()
        try:
            n = typed.count()
            sinks.write_table(C.kept_rows(typed), _batch_path(f"{out_dir}/cleaned", batch_id))
            sinks.write_table(C.quarantined_rows(typed), _batch_path(f"{out_dir}/quarantine", batch_id))
            sinks.write_table(C.validation_checks(typed, expected_rows=n),
                              _batch_path(f"{out_dir}/checks", batch_id))
        finally:
            typed.unpersist()
    return write


def start_clean_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream; cleaned/, quarantine/ and checks/ appear under ``out_dir``."""
    writer = (read_export_stream(spark, source).writeStream
              .foreachBatch(clean_batch_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, part: str = "cleaned") -> DataFrame:
    """Rows written so far by the cleaning stream ('cleaned', 'quarantine' or 'checks')."""
    if part not in ("cleaned", "quarantine", "checks"):
        raise ValueError(part)
    df = spark.read.parquet(f"{out_dir.rstrip('/')}/{part}")
    return df.drop("batch_id")


def hourly_counts(typed: DataFrame) -> DataFrame:
    """Bookings, completions and value per hour and status of some cleaned rows."""
    d = C.kept_rows(typed).filter(F.col("booking_ts").isNotNull() & F.col("booking_status").isNotNull())
    hour = F.make_timestamp_ntz(F.year("booking_ts"), F.month("booking_ts"), F.day("booking_ts"),
                                F.hour("booking_ts"), F.lit(0), F.lit(0))
    return (d.groupBy(hour.alias("window_start"), "booking_status")
             .agg(F.count(F.lit(1)).alias("bookings"),
                  E.count_where(F.col("booking_status") == S.COMPLETED).alias("completed"),
                  F.coalesce(F.sum("booking_value"), F.lit(0.0)).alias("gbv")))


def start_hourly_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                               available_now: bool = True) -> StreamingQuery:
    """Start the hourly-count stream; each batch writes the counts of its own rows under ``out_dir``.

    ``read_hourly_counts`` sums the batches, so a row counts however late
    it arrives and in whatever order files come. A batch that is re-run
    after a restart replaces its own counts. Progress lives in ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(hourly_counts(C.typed_bookings(batch)), _batch_path(out_dir, batch_id))

    writer = (read_export_stream(spark, source).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per hour and status over all batches written so far."""
    return (spark.read.parquet(out_dir).groupBy("window_start", "booking_status")
                 .agg(F.sum("bookings").alias("bookings"), F.sum("completed").alias("completed"),
                      F.sum("gbv").alias("gbv")))


ALERTS_SCHEMA = "booking_id string, customer_id string, driver_id long, wait_minutes double, alert_driver boolean"


def _one_alert_each(alerts: DataFrame) -> DataFrame:
    """One alert for each booking, with its longest wait."""
    return alerts.groupBy("booking_id").agg(F.min("customer_id").alias("customer_id"), F.max("driver_id").alias("driver_id"),
                                            F.max("wait_minutes").alias("wait_minutes"), F.max("alert_driver").alias("alert_driver"))


def wait_alerts(typed: DataFrame, offers: DataFrame, customer_above: float = 10.0, driver_above: float = 12.0) -> DataFrame:
    """Bookings whose vehicle takes more than so many minutes to the pickup, with the customer and the driver to tell.

    The driver is the one who accepted the booking's latest offer of those accepted; null if there is none.
    """
    late = C.kept_rows(typed).where(F.col("booking_id").isNotNull() & (F.col("avg_vtat") > customer_above))
    late = late.groupBy("booking_id").agg(F.min("customer_id").alias("customer_id"), F.max("avg_vtat").alias("wait_minutes"))
    taken = offers.where("response = 'accepted'").select(E.strip_quotes("booking_id").alias("booking_id"), "offer_id", "driver_id")
    drivers = taken.join(late.select("booking_id"), "booking_id").groupBy("booking_id").agg(
        F.max(F.struct("offer_id", "driver_id"))["driver_id"].cast("long").alias("driver_id"))
    return late.join(drivers, "booking_id", "left").select(
        "booking_id", "customer_id", "driver_id", "wait_minutes", (F.col("wait_minutes") > driver_above).alias("alert_driver"))


def start_wait_alert_stream(spark: SparkSession, source: str, offers: DataFrame, out_dir: str, checkpoint: str, *,
                            customer_above: float = 10.0, driver_above: float = 12.0, available_now: bool = True) -> StreamingQuery:
    """Start the alert stream; each batch writes the alerts that are new or that say more than before under ``out_dir``.

    A batch looks only at alerts of the batches before it. So one that is re-run after a restart writes the same alerts
    again in the same place, and a repeated booking row causes no second alert.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        found = wait_alerts(C.typed_bookings(batch), offers, customer_above, driver_above).persist()
        try:
            earlier = sinks.read_optional(batch.sparkSession, out_dir, f"{ALERTS_SCHEMA}, batch_id long").where(
                F.col("batch_id") < batch_id).drop("batch_id")
            known = _one_alert_each(earlier.join(found.select("booking_id"), "booking_id", "left_semi"))
            sinks.write_table(_one_alert_each(found.unionByName(known)).subtract(known),
                              _batch_path(out_dir, batch_id))
        finally:
            found.unpersist()

    writer = (read_export_stream(spark, source).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_wait_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current alert of each booking over all batches written so far."""
    return _one_alert_each(sinks.read_optional(spark, out_dir, ALERTS_SCHEMA))
