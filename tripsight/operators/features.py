"""Feature store: time, trip, zone, cohort and per-customer columns.

All columns are expressions over one row except the per-customer ones,
which come from a grouped aggregate joined back on customer_id. The
aggregate is combined map-side, so a customer holding a large share of the
rows never lands whole in one task. Nor does it in the join back: the few
large accounts are broadcast and their rows dealt out among all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.operators.lookup import broadcast_if_small, unique_lookup


def add_time_features(df: DataFrame, ts: str = "booking_ts") -> DataFrame:
    t = F.col(ts)
    hour = F.hour(t)
    return df.withColumns({
        "hour": hour,
        "day_of_week": F.weekday(t),
        "day_name": F.date_format(t, "EEEE"),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "quarter": F.quarter(t),
        "is_weekend": F.coalesce(F.weekday(t) >= 5, F.lit(False)),
        "time_slot": E.time_slot(hour),
        "date_only": F.to_date(t),
        "booking_month": F.trunc(F.to_date(t), "MM"),
    })


def add_trip_features(df: DataFrame) -> DataFrame:
    status = F.col("booking_status")
    value, dist = F.col("booking_value"), F.col("ride_distance")
    return df.withColumns({
        "fare_per_km": F.when(value.isNotNull() & (dist > 0), value / dist),
        "is_completed": F.coalesce(status == S.COMPLETED, F.lit(False)),
        "is_cancelled": F.coalesce(status.isin(S.CANCELLED_BY_CUSTOMER, S.CANCELLED_BY_DRIVER),
                                   F.lit(False)),
        "cancellation_party": (F.when(status == S.CANCELLED_BY_CUSTOMER, "Customer")
                               .when(status == S.CANCELLED_BY_DRIVER, "Driver")
                               .when(status == S.NO_DRIVER_FOUND, "System")),
        "route": F.concat(F.col("pickup_location"), F.lit(" → "), F.col("drop_location")),
    })


def add_zone_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    """pickup_zone / drop_zone from the lookup (exact text), else 'Unknown'."""
    z = broadcast_if_small(unique_lookup(zones, "location", "zone"))
    pz = z.select(F.col("location").alias("_pl"), F.col("zone").alias("_pz"))
    dz = z.select(F.col("location").alias("_dl"), F.col("zone").alias("_dz"))
    out = (df.join(pz, F.col("pickup_location") == F.col("_pl"), "left")
             .join(dz, F.col("drop_location") == F.col("_dl"), "left"))
    return out.withColumns({
        "pickup_zone": F.coalesce(F.col("_pz"), F.lit(S.ZONE_UNKNOWN)),
        "drop_zone": F.coalesce(F.col("_dz"), F.lit(S.ZONE_UNKNOWN)),
    }).drop("_pl", "_pz", "_dl", "_dz")


def customer_summary(df: DataFrame) -> DataFrame:
    """One row per non-null customer_id with whole-history aggregates."""
    completed_value = F.when(F.col("is_completed"), F.col("booking_value"))
    return (df.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.min("booking_ts").alias("first_booking_date"),
                   F.count(F.lit(1)).alias("eda_customer_total_rides"),
                   E.count_where(F.col("is_completed")).alias("eda_customer_completed_rides"),
                   E.sum_or_zero(completed_value).alias("eda_customer_ocv"),
                   F.avg(completed_value).alias("eda_customer_avg_fare")))


LARGE_ACCOUNT = 100_000  # bookings of a customer whose rows are spread over many tasks


def _join_summary(df: DataFrame) -> DataFrame:
    """Rows with their customer's summary, null for rows without a customer."""
    summary = customer_summary(df)
    values = [c for c in summary.columns if c != "customer_id"]
    size = F.floor(F.col("eda_customer_total_rides") / LARGE_ACCOUNT)
    large = summary.filter(size > 0).withColumnsRenamed({c: f"_large_{c}" for c in values})
    rows = df.join(F.broadcast(large), "customer_id", "left")
    served = F.col("_large_eda_customer_total_rides").isNotNull() | F.col("customer_id").isNull()
    rows = rows.withColumn("_part", F.when(served, F.pmod(F.xxhash64("booking_id", "booking_ts"), F.lit(10_000)) + 1).otherwise(0))
    out = rows.join(summary.filter(size == 0).withColumn("_part", size), ["customer_id", "_part"], "left")
    return (out.withColumns({c: F.coalesce(f"_large_{c}", c) for c in values})
               .drop("_part", *(f"_large_{c}" for c in values)))


def add_customer_features(df: DataFrame) -> DataFrame:
    """Cohort and per-customer columns; null customers get 0 counts and null dates."""
    out = _join_summary(df)
    first_month = F.trunc(F.to_date(F.col("first_booking_date")), "MM")
    return out.withColumns({
        "cohort_month": first_month,
        "months_since_first": (E.month_index("booking_ts") - E.month_index("first_booking_date")
                               ).cast("int"),
        "eda_customer_total_rides": F.coalesce(F.col("eda_customer_total_rides"), F.lit(0)),
        "eda_customer_completed_rides": F.coalesce(F.col("eda_customer_completed_rides"),
                                                   F.lit(0)),
        "eda_customer_ocv": F.coalesce(F.col("eda_customer_ocv"), F.lit(0.0)),
    })


FEATURE_COLUMNS = S.CLEAN_NAMES + [
    "hour", "day_of_week", "day_name", "month", "month_name", "quarter", "is_weekend",
    "time_slot", "date_only", "fare_per_km", "is_completed", "is_cancelled",
    "cancellation_party", "route", "pickup_zone", "drop_zone", "first_booking_date",
    "cohort_month", "booking_month", "months_since_first", "eda_customer_total_rides",
    "eda_customer_completed_rides", "eda_customer_ocv", "eda_customer_avg_fare",
]


def build_feature_store(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned rows plus every derived column, in a fixed column order."""
    df = add_trip_features(add_time_features(clean))
    df = add_zone_features(df, zones)
    df = add_customer_features(df)
    return df.select(*FEATURE_COLUMNS)


def unmapped_locations(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Place names used as pickup or drop that have no zone, with row counts."""
    places = clean.select(
        F.explode(F.array(
            F.struct(F.col("pickup_location").alias("location"), F.lit(1).alias("p"),
                     F.lit(0).alias("d")),
            F.struct(F.col("drop_location").alias("location"), F.lit(0).alias("p"),
                     F.lit(1).alias("d")))).alias("u")
    ).select("u.*").filter(F.col("location").isNotNull())
    known = broadcast_if_small(unique_lookup(zones, "location", "zone")).select("location")
    return (places.join(known, "location", "left_anti")
                  .groupBy("location")
                  .agg(F.sum("p").cast("long").alias("pickup_rows"),
                       F.sum("d").cast("long").alias("drop_rows")))
