"""Hand-worked cases for streams, histogram edges, recency, cleaning runs and the leak guard."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripsight.functions import expressions as E
from tripsight.operators import clean, metrics
from tripsight.plans import inputs, jobs, operations, predictive
from tripsight.streaming import bookings as streams


def test_hourly_counts_do_not_depend_on_files_or_restarts(spark, data_root, tmp_path):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "ride_bookings.parquet"))
    parts = [rows.where("booking_date >= '2024-09'"), rows.where("booking_date < '2024-04'"),
             rows.where("booking_date >= '2024-04' AND booking_date < '2024-09' OR booking_date IS NULL")]
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    for part in parts:  # newest first, and each run goes on where the last one stopped
        part.coalesce(1).write.mode("append").parquet(source)
        streams.start_hourly_counts_stream(spark, source, out, progress).awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.read_hourly_counts(spark, out).collect()}
    want = streams.hourly_counts(clean.typed_bookings(parts[0].union(parts[1]).union(parts[2])))
    assert got == {(r[0], r[1]): (r[2], r[3]) for r in want.collect()}
    assert sum(n for n, _ in got.values()) > 3000


def test_histogram_puts_edge_values_into_the_bin_they_begin(spark):
    values = [3 + i / 10 for i in range(21)] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bins = metrics.equal_width_histogram(df, {"x": 30}).collect()
    for b in bins:
        last = b.bin == 30
        assert b["count"] == sum(b.bin_low <= v and (v < b.bin_high or last) for v in values), b


def test_numbers_and_times_are_read_strictly(spark):
    texts = spark.createDataFrame([("12.5",), ("10d",), ("0x1p3",), ("Infinity",), (" 7 ",), ("-.5",)], "t string")
    assert [r[0] for r in texts.select(E.to_double("t")).collect()] == [12.5, None, None, None, 7.0, -0.5]
    times = spark.createDataFrame([("2024-01-02", "08:15:60"), ("2024-01-02", "08:15:59")], "d string, t string")
    assert [r[0] for r in times.select(E.parse_booking_ts("d", "t")).collect()] == [None, dt.datetime(2024, 1, 2, 8, 15, 59)]


def test_clean_run_is_complete_or_absent(spark, data_root, tmp_path, monkeypatch):
    source, out = str(data_root / "sf0.001" / "ride_bookings.parquet"), tmp_path / "run"
    with monkeypatch.context() as broken:  # a crash after the quarantine was written
        broken.setattr(clean, "validation_checks", lambda *a: (_ for _ in ()).throw(RuntimeError("crash")))
        with pytest.raises(RuntimeError):
            clean.run_clean(spark, source, str(out))
    assert not (out / "cleaned").exists() and not list(out.glob("_staging*"))
    assert clean.run_clean(spark, source, str(out)).rebuilt
    assert not clean.run_clean(spark, source, str(out)).rebuilt
    assert clean.run_clean(spark, source, str(out), force_rebuild=True).rebuilt
    rows = [spark.read.parquet(str(out / part)).count() for part in ("cleaned", "quarantine")]
    assert sum(rows) == spark.read.parquet(source).count()


def test_clean_run_notices_a_changed_source(spark, data_root, tmp_path, monkeypatch):
    source, prints = str(data_root / "sf0.001" / "ride_bookings.parquet"), iter([1, 2])
    monkeypatch.setattr(clean.tables, "fingerprint", lambda df: spark.range(next(prints), 9))
    with pytest.raises(clean.SourceChangedError):
        clean.run_clean(spark, source, str(tmp_path / "run"))
    assert not list((tmp_path / "run").glob("*"))


def test_leak_guard_reads_the_matrix_columns(spark):
    matrix = spark.createDataFrame([("train", 1, 0)], "split string, hour int, label int")
    assert predictive.check_matrix(matrix) is matrix
    with pytest.raises(predictive.LeakError):
        predictive.check_matrix(matrix.withColumn("booking_value", F.lit(1.0)))


def test_heavy_customers_are_dealt_out_by_block(spark, data_root):
    plan = jobs.rolling_customer_history(spark, str(data_root / "sf0.001"))._jdf.queryExecution().toString()
    assert "hashpartitioning(customer_id" in plan and "_bt" in plan.split("REPARTITION_BY_COL")[0].rsplit("hashpartitioning", 1)[-1]


def test_feature_store_is_written_by_month(spark, data_root, tmp_path):
    path = tmp_path / "store"
    stored = jobs.write_feature_store(spark, str(data_root / "sf0.001"), str(path))
    assert stored.count() == inputs.feature_store(spark, str(data_root / "sf0.001")).count()
    assert len(list(path.glob("booking_month=2024-*"))) == 12


def test_driver_performance_counts_repeats_once(spark):
    # Offers and bookings made up for the test.
    offers = spark.createDataFrame([(1, "A", 7, "accepted"), (1, "A", 7, "accepted"), (2, "B", 7, "declined"), (3, "C", 7, "accepted"),
                                    (4, "X", 7, "accepted"), (5, "A", 8, None)], "offer_id long, booking_id string, driver_id long, response string")
    bookings = spark.createDataFrame([("A", "Completed"), ("A", "Completed"), ("C", "Cancelled by Driver"), (None, None)],
                                     "booking_id string, booking_status string")
    got = {r[0]: tuple(r)[1:] for r in operations.driver_performance(offers, bookings).collect()}
    assert got == {7: (4, 3, 75.0, 2, 1, 1, 50.0), 8: (1, 0, 0.0, 0, 0, 0, None)}
