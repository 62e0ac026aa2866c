"""Booking attempts, histories at a moment, daily activity, monthly refreshes and place names, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from tripsight import schema as S
from tripsight.operators import activity, places, refresh

AT = dt.datetime(2024, 3, 1, 8)
MINUTE = dt.timedelta(minutes=1)


def test_active_customers_of_added_days(spark, tmp_path):
    rng, path = random.Random(6), str(tmp_path / "days")
    rows = [(f"c{rng.randrange(4000)}", AT + dt.timedelta(days=day)) for day in range(45) if not 20 <= day < 23 for _ in range(400)] + [(None, AT), ("x", None)]
    df = spark.createDataFrame(rows, "customer_id string, booking_ts timestamp_ntz")
    for part in (df.where("booking_ts < '2024-03-25'"), df.where("booking_ts >= '2024-03-25' OR booking_ts IS NULL")):
        activity.add_days(part, path)
    got = activity.rolling_active(spark, path).orderBy("day").collect()
    assert [r.day for r in got] == [AT.date() + dt.timedelta(days=d) for d in range(45)]
    for r in got:
        for days, estimate in ((1, r.active_1d), (7, r.active_7d), (30, r.active_30d)):
            exact = len({c for c, t in rows if c and t and 0 <= (r.day - t.date()).days < days})
            assert abs(estimate - exact) <= max(2, 0.02 * exact)
        assert r.bookings == sum(1 for c, t in rows if c and t and t.date() == r.day)


def test_only_changed_months_are_written_again(spark, tmp_path):
    def rows(changed):
        made = [(f"b{i}", AT.replace(month=1 + i % 4) if i % 9 else None, "Cash" if i != changed else "UPI") for i in range(40)]
        made += made[:3]
        return spark.createDataFrame(made, "booking_id string, booking_ts timestamp_ntz, payment_method string").selectExpr(
            *(n if n in ("booking_id", "booking_ts", "payment_method") else f"CAST(NULL AS {t}) AS {n}" for n, t in S.CLEAN_COLUMNS))
    stores = [str(tmp_path / name) for name in "abcd"]
    assert all(r.changed and r.stored_rows == 0 for r in refresh.refresh_months(spark, rows(None), stores[0]).collect())
    report = refresh.refresh_months(spark, rows(5).repartition(3), stores[1], stores[0]).collect()
    assert len(report) == 5 and [r.booking_month for r in report if r.changed] == [dt.date(2024, 2, 1)]
    assert not any(r.changed for r in refresh.refresh_months(spark, rows(5), stores[2], stores[1]).collect())
    plain = lambda df: sorted(map(str, df.collect()))
    assert plain(refresh.read_months(spark, stores[2])) == plain(rows(5)) and plain(refresh.read_months(spark, stores[0])) == plain(rows(None))
    gone = {r.booking_month: tuple(r)[1:] for r in refresh.refresh_months(spark, rows(5).where("month(booking_ts) != 3"), stores[3], stores[2]).collect()}
    assert gone[dt.date(2024, 3, 1)][1:] == (0, True) and gone[None][1:] == (0, True) and not gone[dt.date(2024, 2, 1)][2]


@pytest.mark.parametrize(("name", "want"), [
    ("Saffron  park ", ("Saffron Park", "North", 0)), ("Safron Parc", ("Saffron Park", "North", 2)), ("Sector 27", (None, None, None)),
    ("sector  26", ("Sector 26", "South", 0)), ("Somewhere else", (None, None, None)), ("Rose Gate", ("Nose Gate", "East", 1))])
def test_misspelt_places_get_the_zone_of_the_nearest(spark, name, want):
    zones = spark.createDataFrame([("Saffron Park", "North"), ("Sector 26", "South"), ("Nose Gate", "East"), ("Pose Gate", "West")], "location string, zone string")
    asked = spark.createDataFrame([(name, 2, 3)], "location string, pickup_rows long, drop_rows long")
    assert tuple(places.suggest_place_zones(asked, zones).first()) == (name, 5, *want)


def auc(label, score):
    pairs = score[label == 1][:, None] - score[label == 0][None]
    return (pairs > 0).mean() + (pairs == 0).mean() / 2


def test_a_store_in_buckets_joins_by_customer_without_a_shuffle(spark, data_root, tmp_path):
    from tripsight.plans import inputs, jobs

    folder = str(data_root / "sf0.001")
    store = jobs.write_customer_store(spark, folder, "customer_store", str(tmp_path / "store"), buckets=8)
    per_customer = store.groupBy("customer_id").count()
    plan = store.hint("merge").join(per_customer, "customer_id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert sorted(map(str, store.collect())) == sorted(map(str, inputs.feature_store(spark, folder).collect()))
    spark.sql("DROP TABLE customer_store")
