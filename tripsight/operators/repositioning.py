"""Where drivers end up without demand, and the cheapest moves to where they are wanted."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors needn't have this library

NO_GAP = 1e-6  # drivers; smaller gaps come from rounding
WEEK_HOUR = ["day_of_week", "hour"]


def trip_end(ts: str = "booking_ts") -> Column:
    """When a ride ends: the wait and the trip, in minutes, after its booking. Null if that is over 60 years off."""
    minutes = F.coalesce("avg_vtat", F.lit(0.0)) + F.coalesce("avg_ctat", F.lit(0.0))
    return F.timestamp_add("SECOND", F.round(minutes * 60).try_cast("int"), F.col(ts))


def trip_flows(fs: DataFrame) -> DataFrame:
    """Bookings and driven kilometres by both zones and the hours of booking and of arrival.

    Its size follows from the number of zones, not of bookings, so all further steps read it in place of the store.
    """
    shared_dir(fs.sparkSession)
    end = F.when(F.col("is_completed"), trip_end())
    driven = F.when(F.col("is_completed") & (F.col("ride_distance") > 0), F.col("ride_distance"))
    return fs.where("booking_ts IS NOT NULL").groupBy(
        *WEEK_HOUR, "pickup_zone", "drop_zone", F.weekday(end).alias("end_day"), F.hour(end).alias("end_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(driven).alias("km"), F.count(driven).alias("driven")).checkpoint()


def driver_gaps(flows: DataFrame) -> DataFrame:
    """Per weekday and hour, how many more drivers end a ride in a zone than its share of the bookings calls for."""
    event = lambda day, hour, zone, booked, ended: F.struct(
        F.col(day).alias("day_of_week"), F.col(hour).alias("hour"), F.col(zone).alias("zone"),
        F.lit(booked).alias("booked"), F.lit(ended).alias("ended"))
    events = flows.select("n", F.explode(F.array(event("day_of_week", "hour", "pickup_zone", 1, 0),
                                                 event("end_day", "end_hour", "drop_zone", 0, 1))).alias("e")).select("n", "e.*")
    zones = events.where((F.col("zone") != S.ZONE_UNKNOWN) & F.col("hour").isNotNull()).groupBy(*WEEK_HOUR, "zone").agg(
        F.sum(F.col("n") * F.col("booked")).alias("booked"), F.sum(F.col("n") * F.col("ended")).alias("ended"))
    hours = zones.groupBy(*WEEK_HOUR).agg(F.sum("booked").alias("all_booked"), F.sum("ended").alias("all_ended"))
    gap = F.col("ended") - F.col("all_ended") * F.col("booked") / F.col("all_booked")
    return zones.join(hours.where("all_booked > 0"), WEEK_HOUR).select(*WEEK_HOUR, "zone", gap.alias("gap")).where(F.abs("gap") > NO_GAP)


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Drivers to move from each zone with a surplus (rows) to each with a shortage (columns) for the fewest kilometres.

    Drivers leave one after another by the shortest way that is still open. A way may send drivers elsewhere that were
    placed before, which gives back the kilometres of their earlier move. Kilometres are 0 or more.
    """
    left, wanted = surplus.astype(float), shortage * (surplus.sum() / shortage.sum())
    moved, few, near = np.zeros(km.shape), 1e-10 * surplus.sum(), 1e-9 * (1 + km.max())
    while left.max() > few and wanted.max() > few:
        out, back = np.where(left > few, 0.0, np.inf), np.full(len(left), -1)
        arrive, via = np.full(len(wanted), np.inf), np.full(len(wanted), -1)
        undone = np.where(moved > few, -km, np.inf)
        while True:
            ways = out[:, None] + km
            shorter = ways.min(0) < arrive - near
            if not shorter.any():
                break
            arrive[shorter], via[shorter] = ways.min(0)[shorter], ways.argmin(0)[shorter]
            ways = arrive + undone
            shorter = ways.min(1) < out - near
            out[shorter], back[shorter] = ways.min(1)[shorter], ways.argmin(1)[shorter]
        end = to = int(np.where(wanted > few, arrive, np.inf).argmin())
        steps, most = [(via[to], to, 1)], wanted[to]
        while back[via[to]] >= 0:
            zone, to = via[to], back[via[to]]
            most = min(most, moved[zone, to])
            steps += [(zone, to, -1), (via[to], to, 1)]
        most = min(most, left[via[to]])
        for zone, place, sign in steps:
            moved[zone, place] += sign * most
        left[via[to]] -= most
        wanted[end] -= most
    return np.maximum(moved, 0)


def driver_moves(fs: DataFrame) -> DataFrame:
    """For each weekday and hour, the drivers to move between zones so that idle ones meet the demand.

    Rows are feature-store rows; those without a booking time and zones that aren't known are left out. The distance
    between two zones is that of their completed rides, or of all completed rides if they have none (0 if nothing was driven).
    """
    flows = trip_flows(fs)
    gaps = driver_gaps(flows)
    mean = E.safe_div(F.sum("km"), F.sum("driven"))
    usual = flows.agg(mean).first()[0]
    apart = flows.groupBy(F.col("pickup_zone").alias("from_zone"), F.col("drop_zone").alias("to_zone")).agg(mean.alias("km"))
    idle = gaps.where("gap > 0").select(*WEEK_HOUR, F.col("zone").alias("from_zone"), F.col("gap").alias("surplus"))
    short = gaps.where("gap < 0").select(*WEEK_HOUR, F.col("zone").alias("to_zone"), (-F.col("gap")).alias("shortage"))
    pairs = idle.join(short, WEEK_HOUR).join(apart, ["from_zone", "to_zone"], "left").select(
        *WEEK_HOUR, "from_zone", "to_zone", "surplus", "shortage", F.coalesce("km", F.lit(usual), F.lit(0.0)).alias("km"))

    def solve(hour: pd.DataFrame) -> pd.DataFrame:
        hour = hour.sort_values(["from_zone", "to_zone"], ignore_index=True)
        shape = hour["from_zone"].nunique(), hour["to_zone"].nunique()
        surplus, shortage, km = (hour[c].to_numpy().reshape(shape) for c in ("surplus", "shortage", "km"))
        return hour.assign(drivers=cheapest_moves(surplus[:, 0], shortage[0], km).ravel())

    return pairs.groupBy(*WEEK_HOUR).applyInPandas(
        solve, "day_of_week int, hour int, from_zone string, to_zone string, surplus double, shortage double, km double, drivers double")
