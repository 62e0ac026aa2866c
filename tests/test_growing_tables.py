"""Jobs that must keep their share of work per task, and per booking, when tables grow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripsight.operators import features
from tripsight.plans import predictive


@pytest.fixture
def shuffled(spark):
    """Joins and shuffles as for large tables: none is broadcast by itself, and small partitions stay apart."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_of_a_large_account_are_spread(shuffled, monkeypatch):
    at = dt.datetime(2024, 5, 1)
    rows = [(f"b{i}", "firm" if i < 300 else None if i < 310 else f"c{i % 40}", at + dt.timedelta(hours=i), i % 3 == 0, float(i)) for i in range(400)]
    df = shuffled.createDataFrame(rows, "booking_id string, customer_id string, booking_ts timestamp_ntz, is_completed boolean, booking_value double")
    plain = {r.booking_id: r for r in features.add_customer_features(df).collect()}
    monkeypatch.setattr(features, "LARGE_ACCOUNT", 100)
    found = features.add_customer_features(df).withColumn("task", F.spark_partition_id()).collect()
    assert {r.booking_id: r[:-1] for r in found} == {k: tuple(r) for k, r in plain.items()} and len(found) == 400
    assert len({r.task for r in found if r.customer_id == "firm"}) > 1
    firm, nobody = plain["b7"], plain["b305"]
    assert (firm.eda_customer_total_rides, firm.eda_customer_completed_rides, firm.first_booking_date) == (300, 100, at)
    assert (nobody.eda_customer_total_rides, nobody.eda_customer_ocv, nobody.first_booking_date) == (0, 0.0, None)


def test_request_scores_read_the_bookings_twice(spark):
    at, read = dt.datetime(2024, 5, 1), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(done):
        read.add(1)
        return done

    rows = [(at + dt.timedelta(hours=i), ["Auto", "Bike"][i % 2], f"p{i % 3}", f"p{i % 4}", i % 5 > 1) for i in range(100)]
    fs = spark.createDataFrame(rows, "booking_ts timestamp_ntz, vehicle_type string, pickup_location string, drop_location string, is_completed boolean")
    asked = spark.createDataFrame([(1, "c", at, "Auto", "p1", None)] * 2, "request_id long, customer_id string, requested_at timestamp_ntz, "
                                  "vehicle_type string, pickup_location string, drop_location string")
    scores = predictive.score_ride_requests(fs.withColumn("is_completed", counted("is_completed")), asked).collect()
    assert len(scores) == 1 and 0 < scores[0].completion_probability < 1
    assert read.value == 2 * len(rows)  # for the place encoding and for the training rows
