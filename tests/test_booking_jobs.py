"""Merging exports, notices, range checks, cohorts by vehicle, forecasts and report files on small made-up rows."""

import datetime as dt
import random

import pytest

from tripsight import schema as S
from tripsight.operators.merge import current_bookings, merge_export
from tripsight.plans import  inputs, jobs
from tripsight.sources import sinks

DAY = dt.datetime(2024, 3, 1, 12)


def bookings(spark, rows):
    """Cleaned rows that hold the given columns and null elsewhere."""
    schema = ", ".join(f"{n} {t}" for n, t in S.CLEAN_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n in S.CLEAN_NAMES) for r in rows], schema)


def test_merging_pieces_in_any_order_keeps_the_latest_version(spark, tmp_path):
    dice = random.Random(5)
    rows = [{"booking_id": dice.choice(["A", "B", "C", None]), "booking_ts": dice.choice([None, DAY, DAY + dt.timedelta(1)]),
             "customer_id": dice.choice([None, "x", "é", "z"]), "avg_vtat": dice.choice([None, 1.0, 2.0])} for _ in range(60)]
    want = {}
    for r in rows:
        rank = tuple((r.get(c) is not None, r.get(c) or 0) for c in ("booking_ts", "customer_id", "avg_vtat"))
        if r["booking_id"] and rank > want.get(r["booking_id"], ((),)):
            want[r["booking_id"]] = rank
    whole = {tuple(r) for r in current_bookings(bookings(spark, rows)).collect()}
    ranks = {r[0]: tuple((v is not None, v or 0) for v in (r[2], r[1], r[9])) for r in whole}
    assert ranks == want
    first, second = bookings(spark, rows[30:]), bookings(spark, rows[:30])
    merge_export(spark, first, str(tmp_path / "1"))
    merge_export(spark, second, str(tmp_path / "2"), str(tmp_path / "1"))
    again = merge_export(spark, first, str(tmp_path / "3"), str(tmp_path / "2"))
    assert {tuple(r) for r in again.collect()} == whole
    assert spark.read.parquet(str(tmp_path / "2" / "without_id")).count() == sum(r["booking_id"] is None for r in rows[:30])


def test_the_export_is_merged_into_a_stored_table(spark, monkeypatch):
    rows = bookings(spark, [{"booking_id": i, "booking_ts": t} for i, t in (
        ("A", DAY), ("A", DAY + dt.timedelta(200)), ("B", DAY), ("C", None), ("D", DAY + dt.timedelta(200)), (None, DAY))])
    stored = []

    def merge(spark, export, target, before=None):
        stored.append(before and spark.read.parquet(f"{before}/bookings").count())
        return merge_export(spark, export, target, before)
    monkeypatch.setattr(jobs, "merge_export", merge)
    monkeypatch.setattr(inputs, "cleaned", lambda *_: rows)
    got = jobs.merge_booking_exports(spark, "")
    assert stored == [None, 3]
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in current_bookings(rows).collect()}


def test_demand_forecast_beats_the_flat_mean(spark, data_root):
    rows = jobs.zone_demand_forecast(spark, str(data_root / "sf0.01")).toPandas()
    assert len(rows) == 11 * 91 * 24 and rows.forecast_bookings.notna().all()
    fs = inputs.feature_store(spark, str(data_root / "sf0.01")).where("booking_ts < '2024-10-01'")
    flat = {z: n / (274 * 24) for z, n in fs.groupBy("pickup_zone").count().collect()}
    error = ((rows.bookings - rows.forecast_bookings) ** 2).mean()
    assert error < ((rows.bookings - rows.pickup_zone.map(flat)) ** 2).mean()


def test_churn_scores_rank_customers(spark, data_root):
    rows = jobs.customer_churn_scores(spark, str(data_root / "sf0.01")).toPandas()
    assert rows.customer_id.is_unique and rows.rebook_probability.between(0, 1).all()
    ranks, n = rows.rebook_probability.rank(), rows.rebooked.sum()
    assert (ranks[rows.rebooked == 1].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) > 0.5


def test_fare_quotes_cover_every_request(spark, data_root):
    rows = jobs.request_fare_quotes(spark, str(data_root / "sf0.001")).toPandas()
    requests = spark.read.parquet(str(data_root / "sf0.001" / "ride_requests.parquet"))
    assert len(rows) == requests.select("request_id").distinct().count()
    assert rows.estimated_fare.notna().all() and rows.request_id.is_unique


def test_report_files_keep_their_values(spark, tmp_path):
    texts = [None, "", " padded ", 'a "quoted", cell', "two\nlines", "carriage\r\nreturn", "back\\slash", "#note"]
    df = spark.createDataFrame([(t, i / 3, DAY) for i, t in enumerate(texts)], "t string, x double, at timestamp_ntz")
    for _ in range(2):  # the second run replaces the first
        sinks.write_report(df, str(tmp_path / "r"))
    got = sinks.read_report(spark, str(tmp_path / "r"), df.schema).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, df.collect()))
