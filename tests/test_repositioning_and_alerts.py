"""Moves of idle drivers against trying all moves, and wait alerts over restarts, on small made-up rows."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tripsight import schema as S
from tripsight.operators.repositioning import cheapest_moves, driver_gaps, driver_moves, trip_flows
from tripsight.streaming import bookings as streams

MONDAY = dt.datetime(2024, 3, 4, 8)


def test_moves_cost_no_more_than_the_best_of_all_assignments():
    dice = np.random.default_rng(3)
    for _ in range(60):
        surplus = dice.multinomial(6, np.full(3, 1 / 3)).astype(float)
        shortage = dice.multinomial(6, np.full(4, 1 / 4)).astype(float)
        km = dice.integers(0, 9, (3, 4)).astype(float)
        moved = cheapest_moves(surplus / 7, shortage / 7, km) * 7
        assert moved.sum(1) == pytest.approx(surplus) and moved.sum(0) == pytest.approx(shortage)
        froms, tos = np.repeat(range(3), surplus.astype(int)), np.repeat(range(4), shortage.astype(int))
        best = min(km[froms, list(order)].sum() for order in set(itertools.permutations(tos)))
        assert (moved * km).sum() == pytest.approx(best)


def rides(spark, rows):
    return spark.createDataFrame(rows, """booking_ts timestamp_ntz, day_of_week int, hour int, pickup_zone string, drop_zone string,
        is_completed boolean, avg_vtat double, avg_ctat double, ride_distance double""")


def test_a_ride_frees_its_driver_in_the_hour_and_zone_of_its_end(spark):
    late = MONDAY + dt.timedelta(minutes=50)
    fs = rides(spark, [
        (late, 0, 8, "A", "B", True, 4.0, 6.0, 5.0),  # ends at 9:00
        (MONDAY, 0, 8, "A", "Unknown", True, None, None, 3.0),
        (MONDAY + dt.timedelta(hours=1), 0, 9, "A", "B", False, None, None, None),
        (None, None, None, "A", "B", True, 1.0, 1.0, 50.0)])
    gaps = {tuple(r) for r in driver_gaps(trip_flows(fs)).collect()}
    assert gaps == {(0, 9, "B", 1.0), (0, 9, "A", -1.0)}
    # nobody rode from B to A, so the mean of all completed rides stands in
    assert [tuple(r) for r in driver_moves(fs).collect()] == [(0, 9, "B", "A", 1.0, 1.0, 4.0, 1.0)]
    assert driver_moves(fs.where("false")).count() == 0


def export(spark, rows):
    """Raw rows with an id, a customer and a wait."""
    cells = {"booking_id": 0, "customer_id": 1, "avg_vtat": 2}
    return spark.createDataFrame([tuple(r[cells[c]] if c in cells else None for c in S.RAW_COLUMNS) for r in rows], S.RAW_SCHEMA)


def test_alerts_are_given_once_over_restarts_and_repeats(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    offers = spark.createDataFrame([(1, "A", 7, "accepted"), (2, "A", 8, "declined"), (3, "A", 9, "accepted"), (4, "B", 5, None)],
                                   "offer_id long, booking_id string, driver_id long, response string")
    pieces = [[('"A"', "z", "11"), ("B", None, "10.5"), ("C", "c", "10"), (None, "d", "30")],
              [("A", "z", "11"), ("B", None, "10.5")],
              [("A", "y", "12.5"), ("A", "a", "3"), ("D", "null", "12")]]
    written = []
    for piece in pieces:
        export(spark, piece).coalesce(1).write.mode("append").parquet(source)
        streams.start_wait_alert_stream(spark, source, offers, out, progress).awaitTermination()
        written.append(spark.read.schema(streams.ALERTS_SCHEMA).parquet(out).count())
    assert written == [2, 2, 4]
    assert {tuple(r) for r in streams.read_wait_alerts(spark, out).collect()} == {
        ("A", "y", 9, 12.5, True), ("B", None, None, 10.5, False), ("D", None, None, 12.0, False)}
