"""Diagnostic reports: why bookings fail, waits, ratings, fares and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.operators import metrics as M
from tripsight.plans.inputs import FEATURE_STORE_SQL as _FS



def cancellation_reasons(fs: DataFrame) -> DataFrame:
    """Reason frequencies for customer cancels, driver cancels and incomplete rides."""
    kinds = F.when(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER, F.struct(
        F.lit("customer").alias("kind"), F.col("customer_cancel_reason").alias("reason"))
    ).when(F.col("booking_status") == S.CANCELLED_BY_DRIVER, F.struct(
        F.lit("driver").alias("kind"), F.col("driver_cancel_reason").alias("reason"))
    ).when(F.col("booking_status") == S.INCOMPLETE, F.struct(
        F.lit("incomplete").alias("kind"), F.col("incomplete_reason").alias("reason")))
    g = (fs.select(kinds.alias("k")).select("k.*").filter(F.col("reason").isNotNull())
           .groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("rows")))
    return g.withColumn("share_pct", M.share_of_total("rows", partition=["kind"]))


def _rate_by(fs: DataFrame, dims: dict, pred, count_name: str, pct_name: str) -> DataFrame:
    g = M.by_dimensions(fs, dims, [F.count(F.lit(1)).alias("bookings"), E.count_where(pred).alias(count_name)])
    return g.withColumn(pct_name, E.pct(F.col(count_name), F.col("bookings")))


def cancel_rate_by_dimension(fs: DataFrame) -> DataFrame:
    """Cancellation rate (either party) by vehicle type, time slot and weekday."""
    return _rate_by(fs, {"vehicle_type": "vehicle_type", "time_slot": "time_slot",
                         "day_of_week": "day_of_week"},
                    F.col("is_cancelled"), "cancelled", "cancel_rate_pct")


def no_driver_rate_by_dimension(fs: DataFrame) -> DataFrame:
    """No-driver-found rate by vehicle type, time slot, month and pickup zone."""
    return _rate_by(fs, {"vehicle_type": "vehicle_type", "time_slot": "time_slot",
                         "month": "month", "pickup_zone": "pickup_zone"},
                    F.col("booking_status") == S.NO_DRIVER_FOUND, "no_driver", "no_driver_pct")


def incomplete_rate_by_dimension(fs: DataFrame) -> DataFrame:
    """Incomplete-ride rate by vehicle type and time slot."""
    return _rate_by(fs, {"vehicle_type": "vehicle_type", "time_slot": "time_slot"},
                    F.col("booking_status") == S.INCOMPLETE, "incomplete", "incomplete_pct")


def wait_times_by_dimension(fs: DataFrame) -> DataFrame:
    """Mean arrival and trip time by vehicle type and time slot."""
    return M.by_dimensions(fs, {"vehicle_type": "vehicle_type", "time_slot": "time_slot"},
                           [F.count(F.lit(1)).alias("bookings"), F.avg("avg_vtat").alias("avg_vtat"),
                            F.avg("avg_ctat").alias("avg_ctat")])


def cancel_rate_by_vtat_quartile(fs: DataFrame) -> DataFrame:
    """Customer-cancel rate per quartile of vehicle arrival time.

    The three quartile edges are exact quantiles (one small aggregate whose
    three numbers are read back); equal edges make the quartiles undefined
    and raise ``ValueError``.
    """
    d = fs.filter(F.col("avg_vtat").isNotNull())
    row = d.agg(M.exact_quantiles("avg_vtat", [0.25, 0.5, 0.75]).alias("e")).first()
    if row is None or row["e"] is None:
        return d.select(F.lit(1).alias("quartile"), F.lit(0).cast("long").alias("bookings"),
                        F.lit(0).cast("long").alias("customer_cancelled"),
                        F.lit(None).cast("double").alias("cust_cancel_pct"),
                        F.lit(None).cast("double").alias("vtat_low"),
                        F.lit(None).cast("double").alias("vtat_high")).limit(0)
    e1, e2, e3 = row["e"]
    if len({e1, e2, e3}) < 3:
        raise ValueError(f"quartile edges are not distinct: {e1}, {e2}, {e3}")
    x = F.col("avg_vtat")
    q = F.when(x <= e1, 1).when(x <= e2, 2).when(x <= e3, 3).otherwise(4)
    return (d.groupBy(q.alias("quartile"))
             .agg(F.count(F.lit(1)).alias("bookings"),
                  E.count_where(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER).alias("customer_cancelled"),
                  F.min(x).alias("vtat_low"), F.max(x).alias("vtat_high"))
             .select(F.col("quartile").cast("int"), "bookings", "customer_cancelled",
                     E.pct(F.col("customer_cancelled"), F.col("bookings")).alias("cust_cancel_pct"),
                     "vtat_low", "vtat_high"))


def low_rated_rides(fs: DataFrame) -> DataFrame:
    """Completed rides rated below 4.0 by vehicle type, plus a total row (null type)."""
    g = (fs.filter(F.col("is_completed")).rollup("vehicle_type")
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("completed"),
                E.count_where(F.col("driver_rating") < 4.0).alias("low_rated")))
    g = g.filter((F.col("_gid") == 1) | F.col("vehicle_type").isNotNull())
    return g.select("vehicle_type", "completed", "low_rated",
                    E.pct(F.col("low_rated"), F.col("completed")).alias("low_rated_pct"))


def _corr(x, y):
    n = E.count_where(x.isNotNull() & y.isNotNull())
    r = F.corr(x, y)
    return n, F.when((n >= 2) & ~F.isnan(r), r)


def metric_correlations(fs: DataFrame) -> DataFrame:
    """Pearson correlations of fare~driver rating, wait~customer rating, distance~customer rating."""
    c = lambda name: F.when(F.col("is_completed"), F.col(name))
    pairs = [("booking_value~driver_rating", c("booking_value"), c("driver_rating")),
             ("avg_vtat~customer_rating", F.col("avg_vtat"), F.col("customer_rating")),
             ("ride_distance~customer_rating", c("ride_distance"), c("customer_rating"))]
    aggs = []
    for i, (_, x, y) in enumerate(pairs):
        n, r = _corr(x, y)
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    wide = fs.agg(*aggs)
    stacked = ", ".join(f"'{p}', n{i}, r{i}" for i, (p, _, _) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stacked}) as (pair, n, r)")


def fare_per_km_by_vehicle(fs: DataFrame) -> DataFrame:
    """Mean of per-ride fare per km of completed rides by vehicle type."""
    return (fs.filter(F.col("is_completed") & F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
              .agg(F.count(F.lit(1)).alias("rides"), F.avg("fare_per_km").alias("avg_fare_per_km")))


def route_gbv_concentration(fs: DataFrame) -> DataFrame:
    """Share of completed value carried by the top tenth of routes, and the top routes.

    Routes are bounded by places x places, so ranking the per-route
    aggregate in one window is small work; the total uses every completed row.
    """
    c = fs.filter(F.col("is_completed"))
    per_route = (c.filter(F.col("route").isNotNull()).groupBy("route")
                  .agg(E.sum_or_zero("booking_value").alias("gbv")))
    everything = c.agg(E.sum_or_zero("booking_value").alias("gbv")).select(
        F.lit(None).cast("string").alias("route"), "gbv")
    both = per_route.withColumn("_r", F.lit(True)).unionByName(
        everything.withColumn("_r", F.lit(False)))
    w_all = Window.partitionBy()
    ranked = both.withColumns({
        "_total": F.max(F.when(~F.col("_r"), F.col("gbv"))).over(w_all),
        "_routes": F.count(F.when(F.col("_r"), 1)).over(w_all),
    }).filter(F.col("_r"))
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("gbv").desc(), F.col("route").asc())))
    k = F.greatest(F.lit(1), F.floor(F.col("_routes") / 10))
    top_sum = F.sum(F.when(F.col("rank") <= k, F.col("gbv"))).over(w_all)
    return (ranked.withColumns({"in_top_tenth": F.col("rank") <= k,
                                "top_tenth_share_pct": E.pct(top_sum, F.col("_total"))})
                  .filter(F.col("rank") <= F.greatest(k, F.lit(10)))
                  .select(F.col("rank").cast("int"), "route", "gbv", "in_top_tenth",
                          "top_tenth_share_pct"))


def vehicle_diagnostics(fs: DataFrame) -> DataFrame:
    """Per vehicle type: failure rates, waits and completed fare per km (unrounded)."""
    g = (fs.filter(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
           .agg(F.count(F.lit(1)).alias("n"), E.count_where(F.col("is_cancelled")).alias("c"),
                E.count_where(F.col("booking_status") == S.NO_DRIVER_FOUND).alias("d"),
                E.count_where(F.col("booking_status") == S.INCOMPLETE).alias("i"),
                F.avg("avg_vtat").alias("avg_vtat_min"), F.avg("avg_ctat").alias("avg_ctat_min"),
                F.avg(F.when(F.col("is_completed"), F.col("fare_per_km"))).alias("avg_fare_per_km")))
    n = F.col("n")
    return g.select("vehicle_type", E.pct(F.col("c"), n).alias("canc_rate_pct"),
                    E.pct(F.col("d"), n).alias("ndf_rate_pct"),
                    E.pct(F.col("i"), n).alias("inc_rate_pct"),
                    "avg_vtat_min", "avg_ctat_min", "avg_fare_per_km")


def cancel_rate_by_pickup_zone(fs: DataFrame) -> DataFrame:
    """Cancellation rates by pickup zone split by party ('Unknown' included)."""
    g = (fs.groupBy("pickup_zone")
           .agg(F.count(F.lit(1)).alias("bookings"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER).alias("cust_cancelled"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_DRIVER).alias("drv_cancelled")))
    b = F.col("bookings")
    return g.select("pickup_zone", "bookings", "cust_cancelled", "drv_cancelled",
                    E.pct(F.col("cust_cancelled") + F.col("drv_cancelled"), b).alias("cancel_pct"),
                    E.pct(F.col("cust_cancelled"), b).alias("cust_cancel_pct"),
                    E.pct(F.col("drv_cancelled"), b).alias("drv_cancel_pct"))


def wait_times_by_pickup_zone(fs: DataFrame) -> DataFrame:
    """Mean arrival and trip time per pickup zone ('Unknown' included).

    Arrival time is averaged over the bookings that were dispatched (a
    vehicle was on its way); trip time over those that record one.
    """
    return (fs.groupBy("pickup_zone")
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.count("avg_vtat").alias("with_vtat"),
                   F.avg("avg_vtat").alias("avg_vtat"),
                   F.count("avg_ctat").alias("with_ctat"),
                   F.avg("avg_ctat").alias("avg_ctat")))


def wait_distribution_by_dimension(fs: DataFrame) -> DataFrame:
    """Exact distribution of arrival and trip time by vehicle, slot and pickup zone."""
    probs = [0.25, 0.5, 0.75, 0.9]
    stacked = fs.select(
        F.explode(F.array(
            F.struct(F.lit("avg_vtat").alias("measure"), F.col("avg_vtat").alias("x"),
                     F.lit(True).alias("zone_ok")),
            F.struct(F.lit("avg_ctat").alias("measure"), F.col("avg_ctat").alias("x"),
                     F.lit(False).alias("zone_ok")))).alias("m"),
        "vehicle_type", "time_slot", "pickup_zone",
    ).select("m.*", "vehicle_type", "time_slot",
             F.when(F.col("m.zone_ok"), F.col("pickup_zone")).alias("pickup_zone")
             ).filter(F.col("x").isNotNull())
    return _by_measure_dims(stacked, probs)


def _by_measure_dims(stacked: DataFrame, probs) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in ("vehicle_type", "time_slot", "pickup_zone")])
    x = stacked.select("measure", "x", F.explode(pairs).alias("p")).select(
        "measure", "x", "p.*").filter(F.col("value").isNotNull())
    g = x.groupBy("measure", "dimension", "value").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.min("x").alias("min"),
        M.exact_quantiles("x", probs).alias("_q"), F.max("x").alias("max"))
    return g.select("measure", "dimension", "value", "n", "mean", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), F.col("_q")[3].alias("p90"), "max")


def low_rated_routes(fs: DataFrame, top_n: int = 10, min_rides: int = 5) -> DataFrame:
    """Routes with the most completed rides rated below 4.0 (with enough rides)."""
    g = (fs.filter(F.col("is_completed") & F.col("route").isNotNull() & F.col("driver_rating").isNotNull())
           .groupBy("route")
           .agg(F.count(F.lit(1)).alias("rides"), E.count_where(F.col("driver_rating") < 4.0).alias("low_rated"))
           .withColumn("low_rated_pct", E.pct(F.col("low_rated"), F.col("rides")))
           .filter(F.col("rides") >= min_rides))
    top = M.top_n(g, [F.col("low_rated").desc(), F.col("low_rated_pct").desc(),
                      F.col("route").asc()], top_n)
    return top.select(F.col("rank").cast("int"), "route", "rides", "low_rated", "low_rated_pct")


VTAT_BANDS = [("<5", 0, 5), ("5-10", 5, 10), ("10-15", 10, 15), ("15-20", 15, 20),
              ("20+", 20, None)]


def wait_vs_rating_bands(fs: DataFrame) -> DataFrame:
    """Mean customer and driver rating per arrival-time band, with the correlation."""
    d = fs.filter(F.col("is_completed") & F.col("avg_vtat").isNotNull() & F.col("customer_rating").isNotNull())
    x = F.col("avg_vtat")
    band = None
    order = None
    for i, (label, lo, hi) in enumerate(VTAT_BANDS, start=1):
        cond = (x >= lo) if hi is None else ((x >= lo) & (x < hi))
        band = F.when(cond, label) if band is None else band.when(cond, label)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    per_band = (d.withColumns({"vtat_band": band, "band_order": order})
                 .filter(F.col("vtat_band").isNotNull())
                 .groupBy("vtat_band", "band_order")
                 .agg(F.count(F.lit(1)).alias("rides"), F.avg("customer_rating").alias("avg_customer_rating"),
                      F.avg("driver_rating").alias("avg_driver_rating"),
                      F.corr("avg_vtat", "customer_rating").alias("_r"),
                      F.count(F.lit(1)).alias("_n")))
    # The band rows carry their own correlation; the overall one comes from
    # a null-band row over all rows, spread with a window over the few bands.
    overall = (d.agg(F.corr("avg_vtat", "customer_rating").alias("_r"), F.count(F.lit(1)).alias("_n"))
                .select(F.lit(None).cast("string").alias("vtat_band"),
                        F.lit(None).cast("int").alias("band_order"),
                        F.lit(0).cast("long").alias("rides"),
                        F.lit(None).cast("double").alias("avg_customer_rating"),
                        F.lit(None).cast("double").alias("avg_driver_rating"), "_r", "_n"))
    u = per_band.unionByName(overall)
    r = F.max(F.when(F.col("vtat_band").isNull() & (F.col("_n") >= 2) & ~F.isnan(F.col("_r")),
                     F.col("_r"))).over(Window.partitionBy())
    return (u.withColumn("pearson_r", r)
             .filter(F.col("vtat_band").isNotNull())
             .select("vtat_band", F.col("band_order").cast("int"), "rides",
                     "avg_customer_rating", "avg_driver_rating", "pearson_r"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _rate_sql(dims: dict, pred: str, count_name: str, pct_name: str) -> str:
    parts = "\n        UNION ALL ".join(
        f"SELECT '{name}' AS dimension, CAST({col} AS VARCHAR) AS value, ({pred}) AS hit FROM fs"
        for name, col in dims.items())
    return _FS + f"""
, u AS ({parts})
SELECT dimension, value, count(*) AS bookings, count_if(coalesce(hit, false)) AS {count_name},
       count_if(coalesce(hit, false)) * 100.0 / count(*) AS {pct_name}
FROM u WHERE value IS NOT NULL GROUP BY dimension, value"""


CANCEL_RATE_BY_DIMENSION_SQL = _rate_sql(
    {"vehicle_type": "vehicle_type", "time_slot": "time_slot", "day_of_week": "day_of_week"},
    "is_cancelled", "cancelled", "cancel_rate_pct")

NO_DRIVER_RATE_BY_DIMENSION_SQL = _rate_sql(
    {"vehicle_type": "vehicle_type", "time_slot": "time_slot", "month": "month",
     "pickup_zone": "pickup_zone"},
    "booking_status = 'No Driver Found'", "no_driver", "no_driver_pct")

INCOMPLETE_RATE_BY_DIMENSION_SQL = _rate_sql(
    {"vehicle_type": "vehicle_type", "time_slot": "time_slot"},
    "booking_status = 'Incomplete'", "incomplete", "incomplete_pct")

WAIT_TIMES_BY_DIMENSION_SQL = _FS + """
, u AS (SELECT 'vehicle_type' AS dimension, vehicle_type AS value, avg_vtat, avg_ctat FROM fs
        UNION ALL SELECT 'time_slot', time_slot, avg_vtat, avg_ctat FROM fs)
SELECT dimension, value, count(*) AS bookings, avg(avg_vtat) AS avg_vtat, avg(avg_ctat) AS avg_ctat
FROM u WHERE value IS NOT NULL GROUP BY dimension, value"""

LOW_RATED_RIDES_SQL = _FS + """
, done AS (SELECT * FROM fs WHERE is_completed)
SELECT vehicle_type, count(*) AS completed, count_if(driver_rating < 4.0) AS low_rated,
       count_if(driver_rating < 4.0) * 100.0 / count(*) AS low_rated_pct
FROM done WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
UNION ALL
SELECT NULL, count(*), count_if(driver_rating < 4.0), count_if(driver_rating < 4.0) * 100.0 / count(*)
FROM done"""

METRIC_CORRELATIONS_SQL = _FS + """
SELECT 'booking_value~driver_rating' AS pair,
       count_if(is_completed AND booking_value IS NOT NULL AND driver_rating IS NOT NULL) AS n,
       corr(CASE WHEN is_completed THEN booking_value END, CASE WHEN is_completed THEN driver_rating END) AS r
FROM fs
UNION ALL
SELECT 'avg_vtat~customer_rating', count_if(avg_vtat IS NOT NULL AND customer_rating IS NOT NULL),
       corr(avg_vtat, customer_rating) FROM fs
UNION ALL
SELECT 'ride_distance~customer_rating',
       count_if(is_completed AND ride_distance IS NOT NULL AND customer_rating IS NOT NULL),
       corr(CASE WHEN is_completed THEN ride_distance END, CASE WHEN is_completed THEN customer_rating END)
FROM fs"""

FARE_PER_KM_BY_VEHICLE_SQL = _FS + """
SELECT vehicle_type, count(*) AS rides, avg(fare_per_km) AS avg_fare_per_km
FROM fs WHERE is_completed AND vehicle_type IS NOT NULL GROUP BY vehicle_type"""

VEHICLE_DIAGNOSTICS_SQL = _FS + """
SELECT vehicle_type,
       count_if(is_cancelled) * 100.0 / count(*) AS canc_rate_pct,
       count_if(booking_status = 'No Driver Found') * 100.0 / count(*) AS ndf_rate_pct,
       count_if(booking_status = 'Incomplete') * 100.0 / count(*) AS inc_rate_pct,
       avg(avg_vtat) AS avg_vtat_min, avg(avg_ctat) AS avg_ctat_min,
       avg(CASE WHEN is_completed THEN fare_per_km END) AS avg_fare_per_km
FROM fs WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""

CANCEL_RATE_BY_PICKUP_ZONE_SQL = _FS + """
SELECT pickup_zone, count(*) AS bookings,
       count_if(booking_status = 'Cancelled by Customer') AS cust_cancelled,
       count_if(booking_status = 'Cancelled by Driver') AS drv_cancelled,
       (count_if(booking_status = 'Cancelled by Customer') + count_if(booking_status = 'Cancelled by Driver')) * 100.0 / count(*) AS cancel_pct,
       count_if(booking_status = 'Cancelled by Customer') * 100.0 / count(*) AS cust_cancel_pct,
       count_if(booking_status = 'Cancelled by Driver') * 100.0 / count(*) AS drv_cancel_pct
FROM fs GROUP BY pickup_zone"""

WAIT_TIMES_BY_PICKUP_ZONE_SQL = _FS + """
SELECT pickup_zone, count(*) AS bookings, count(avg_vtat) AS with_vtat, avg(avg_vtat) AS avg_vtat,
       count(avg_ctat) AS with_ctat, avg(avg_ctat) AS avg_ctat
FROM fs GROUP BY pickup_zone"""

CANCELLATION_REASONS_SQL = _FS + """
SELECT kind, reason, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY kind) AS share_pct FROM (
  SELECT kind, reason, count(*) AS rows FROM (
    SELECT CASE booking_status WHEN 'Cancelled by Customer' THEN 'customer'
                               WHEN 'Cancelled by Driver' THEN 'driver'
                               WHEN 'Incomplete' THEN 'incomplete' END AS kind,
           CASE booking_status WHEN 'Cancelled by Customer' THEN customer_cancel_reason
                               WHEN 'Cancelled by Driver' THEN driver_cancel_reason
                               WHEN 'Incomplete' THEN incomplete_reason END AS reason
    FROM fs) x
  WHERE kind IS NOT NULL AND reason IS NOT NULL GROUP BY kind, reason) y"""

FARE_BOX_STATS_SQL = _FS + """
, d AS (SELECT * FROM fs WHERE is_completed AND booking_value IS NOT NULL AND vehicle_type IS NOT NULL),
  g AS (SELECT vehicle_type, count(*) AS n, avg(booking_value) AS mean, stddev_samp(booking_value) AS std,
               min(booking_value) AS min, quantile_cont(booking_value, 0.25) AS q1,
               quantile_cont(booking_value, 0.5) AS median, quantile_cont(booking_value, 0.75) AS q3,
               max(booking_value) AS max
        FROM d GROUP BY vehicle_type)
SELECT g.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM d WHERE d.vehicle_type = g.vehicle_type AND d.booking_value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
       (SELECT count(*) FROM d WHERE d.vehicle_type = g.vehicle_type AND d.booking_value > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM g"""
