"""Cleaning rules on raw export rows built here (all text, as in the export).

The rows are made up for the test; some are deliberately malformed.
"""

import datetime as dt

from tripsight import schema as S
from tripsight.operators import clean as C
from tripsight.operators import features as FS
from tripsight.sources import tables


def raw_row(**cells):
    row = {c: "null" for c in S.RAW_COLUMNS}
    row.update({"booking_date": "2024-03-01", "booking_time": "08:15:00", "booking_id": '"CNR1"',
                "customer_id": '"CID1"', "booking_status": "Completed", "vehicle_type": "Auto",
                "pickup_location": "Place A", "drop_location": "Place B", "avg_vtat": "5.5",
                "avg_ctat": "20.1", "booking_value": "250", "ride_distance": "10.0",
                "driver_ratings": "4.5", "customer_rating": "4.8", "payment_method": "UPI"})
    row.update(cells)
    return tuple(row[c] for c in S.RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def test_typing_strips_quotes_and_missing_tokens(spark):
    rows = [
        raw_row(),
        raw_row(booking_id='"""CNR2"""', customer_id="CID2", booking_value="", ride_distance="null",
                booking_status="Cancelled by Driver", cancelled_rides_by_driver="1.0",
                driver_cancellation_reason="Personal & Car related issues"),
        raw_row(booking_id='"CNR3"', booking_date="2024-02-30", avg_vtat="abc", driver_ratings="NaN"),
        raw_row(booking_id='"CNR4"', booking_time="8:15:00", customer_rating=" 4.1 "),
    ]
    typed = {r["booking_id"]: r for r in C.typed_bookings(raw_frame(spark, rows)).collect()}
    assert set(typed) == {"CNR1", "CNR2", "CNR3", "CNR4"}
    a = typed["CNR1"]
    assert a["customer_id"] == "CID1" and a["booking_ts"] == dt.datetime(2024, 3, 1, 8, 15)
    assert a["booking_value"] == 250.0 and a["cancelled_by_driver"] is None
    b = typed["CNR2"]
    assert b["customer_id"] == "CID2" and b["booking_value"] is None and b["ride_distance"] is None
    assert b["cancelled_by_driver"] == 1
    c = typed["CNR3"]
    assert c["booking_ts"] is None           # 30 February does not exist
    assert c["avg_vtat"] is None and c["driver_rating"] is None  # text and NaN never reach the table
    assert typed["CNR4"]["booking_ts"] is None  # the hour must have two digits
    assert all(v != "null" for r in typed.values() for v in r.asDict().values())


def test_quarantine_splits_completed_rows_without_fare(spark):
    rows = [raw_row(booking_id='"K1"'),
            raw_row(booking_id='"Q1"', booking_value="null"),
            raw_row(booking_id='"K2"', booking_status="No Driver Found", booking_value="null", avg_vtat="null"),
            raw_row(booking_id='"K3"', booking_status="null", booking_value="null")]
    typed = C.typed_bookings(raw_frame(spark, rows))
    kept = {r["booking_id"] for r in C.kept_rows(typed).collect()}
    quarantined = {r["booking_id"] for r in C.quarantined_rows(typed).collect()}
    assert kept == {"K1", "K2", "K3"} and quarantined == {"Q1"}


def test_feature_store_derivations(spark):
    rows = [raw_row(booking_id='"F1"', customer_id='"C9"', booking_date="2024-01-05", booking_time="23:10:00"),
            raw_row(booking_id='"F2"', customer_id='"C9"', booking_date="2024-03-02", booking_time="07:00:00",
                    booking_status="Cancelled by Customer", booking_value="null", ride_distance="null",
                    pickup_location="Nowhere"),
            raw_row(booking_id='"F3"', customer_id="null", ride_distance="0")]
    zones = spark.createDataFrame([("Place A", "North"), ("Place B", "South")], tables.ZONES_SCHEMA)
    fs = {r["booking_id"]: r for r in FS.build_feature_store(C.clean_bookings(raw_frame(spark, rows)),
                                                             zones).collect()}
    f1, f2, f3 = fs["F1"], fs["F2"], fs["F3"]
    assert f1["is_completed"] and not f2["is_completed"]
    assert f1["fare_per_km"] == 25.0 and f2["fare_per_km"] is None
    assert f3["fare_per_km"] is None  # zero distance gives no fare per km
    assert f1["pickup_zone"] == "North" and f2["pickup_zone"] == "Unknown"
    assert f1["cohort_month"] == f2["cohort_month"]
    assert f1["hour"] == 23 and f2["hour"] == 7


def test_fingerprint_ignores_order_but_sees_repeats(spark):
    rows = [raw_row(booking_id=f'"R{i}"') for i in range(20)]
    a = tables.fingerprint(raw_frame(spark, rows)).first()
    b = tables.fingerprint(raw_frame(spark, list(reversed(rows))).repartition(4)).first()
    c = tables.fingerprint(raw_frame(spark, rows + rows[:1])).first()
    d = tables.fingerprint(raw_frame(spark, rows[:-1] + [raw_row(booking_id='"R19"', avg_ctat="")])).first()
    assert a == b
    assert c["row_count"] == 21 and c["fingerprint"] != a["fingerprint"]
    assert d["fingerprint"] != a["fingerprint"]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from tripsight.plans import jobs
    d = str(data_root / "odd")
    one = jobs.vehicle_stats(spark, d).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = jobs.vehicle_stats(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(one, key=key) == sorted(other, key=key)


def test_csv_exports_keep_quotes_and_line_breaks_and_can_be_shared_by_tasks(spark, tmp_path):
    rows = [raw_row(booking_id=f'"B{i}"', driver_cancellation_reason="late, \n twice" if i == 1 else "said \"no\"") for i in range(3)]
    lines = [",".join(S.RAW_COLUMNS)] + [",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows]
    broken, plain = tmp_path / "broken.csv", tmp_path / "plain.csv"
    broken.write_text("\n".join(lines) + "\n")
    assert {tuple(r) for r in tables.read_raw_bookings(spark, str(broken)).collect()} == set(rows)
    plain.write_text("\n".join([lines[0]] + [lines[1]] * 60_000) + "\n")
    shared = tables.read_raw_bookings(spark, str(plain), line_breaks=False)
    assert shared.rdd.getNumPartitions() > 1 == tables.read_raw_bookings(spark, str(plain)).rdd.getNumPartitions()
    assert [tuple(r) for r in shared.distinct().collect()] == [rows[0]] and shared.count() == 60_000
