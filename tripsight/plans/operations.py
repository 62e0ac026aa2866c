"""Cancellation, time-of-demand, vehicle/fare and location reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.operators import metrics as M
from tripsight.operators.quantiles import distribution, value_counts
from tripsight.plans.inputs import FEATURE_STORE_SQL as _FS


# Failure kinds in report order; the dashboard's failure total leaves out Incomplete.
FAILURE_KINDS = [(S.CANCELLED_BY_CUSTOMER, True), (S.CANCELLED_BY_DRIVER, True),
                 (S.NO_DRIVER_FOUND, True), (S.INCOMPLETE, False)]


# ---------------------------------------------------------------- cancellations

def failure_landscape(fs: DataFrame) -> DataFrame:
    """Each failure kind with its share of bookings and the overall failure rate."""
    aggs = [F.count(F.lit(1)).alias("total")] + [E.count_where(F.col("booking_status") == k).alias(f"k{i}")
                                    for i, (k, _) in enumerate(FAILURE_KINDS)]
    wide = fs.agg(*aggs)
    entries = ", ".join(f"'{k}', {i + 1}, k{i}, {str(dash).lower()}"
                        for i, (k, dash) in enumerate(FAILURE_KINDS))
    all_fail = sum((F.col(f"k{i}") for i in range(len(FAILURE_KINDS))), F.lit(0))
    wide = wide.withColumn("_fail", all_fail)
    long = wide.selectExpr(
        f"stack({len(FAILURE_KINDS)}, {entries}) as (failure_kind, kind_order, bookings, "
        "in_dashboard_total)", "total", "_fail")
    return long.select("failure_kind", F.col("kind_order").cast("int"),
                       F.col("bookings").cast("long"),
                       E.pct(F.col("bookings"), F.col("total")).alias("pct_of_total"),
                       F.col("total").alias("total_bookings"),
                       E.pct(F.col("_fail"), F.col("total")).alias("failure_rate_pct"),
                       "in_dashboard_total")


def cancellations_by_vehicle_and_slot(fs: DataFrame) -> DataFrame:
    """Customer and driver cancellations by vehicle type and by time slot."""
    party = (F.when(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER, "Customer")
             .when(F.col("booking_status") == S.CANCELLED_BY_DRIVER, "Driver"))
    d = fs.withColumn("party", party).filter(F.col("party").isNotNull())
    pairs = F.array(F.struct(F.lit("vehicle_type").alias("dimension"),
                             F.col("vehicle_type").alias("value")),
                    F.struct(F.lit("time_slot").alias("dimension"), F.col("time_slot").alias("value")))
    g = (d.select("party", F.explode(pairs).alias("p")).select("party", "p.*")
          .filter(F.col("value").isNotNull())
          .groupBy("party", "dimension", "value").agg(F.count(F.lit(1)).alias("cancellations")))
    return g.select("party", "dimension", "value", "cancellations",
                    M.share_of_total("cancellations", partition=["party", "dimension"])
                    .alias("share_pct"),
                    F.when(F.col("dimension") == "time_slot", E.slot_order("value"))
                    .cast("int").alias("slot_order"))


def cancel_wait_gap(fs: DataFrame) -> DataFrame:
    """Mean arrival time of customer-cancelled vs all dispatched bookings."""
    v = F.col("avg_vtat")
    cc = F.col("booking_status") == S.CANCELLED_BY_CUSTOMER
    g = fs.agg(F.count(v).alias("dispatched"), F.avg(v).alias("avg_vtat_all"),
               E.count_where(cc & v.isNotNull()).alias("cust_cancelled"),
               F.avg(F.when(cc, v)).alias("avg_vtat_cust_cancel"))
    return g.withColumn("difference_min", F.col("avg_vtat_cust_cancel") - F.col("avg_vtat_all"))


def monthly_cancel_rates(fs: DataFrame) -> DataFrame:
    """Monthly customer-cancel rate and overall cancel rate."""
    g = (fs.filter(F.col("month").isNotNull()).groupBy("month")
           .agg(F.count(F.lit(1)).alias("bookings"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER).alias("cust_cancelled"),
                E.count_where(F.col("is_cancelled")).alias("cancelled")))
    return g.withColumns({"cust_cancel_pct": E.pct(F.col("cust_cancelled"), F.col("bookings")),
                          "cancel_pct": E.pct(F.col("cancelled"), F.col("bookings"))})


def cancel_rate_by_party_and_vehicle(fs: DataFrame) -> DataFrame:
    """Per vehicle type, cancel rates split into customer and driver parts."""
    g = (fs.filter(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
           .agg(F.count(F.lit(1)).alias("total"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER).alias("canc_cust"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_DRIVER).alias("canc_drv")))
    cust = E.pct(F.col("canc_cust"), F.col("total"))
    drv = E.pct(F.col("canc_drv"), F.col("total"))
    return g.select("vehicle_type", "total", "canc_cust", "canc_drv", cust.alias("cust_pct"),
                    drv.alias("drv_pct"), (cust + drv).alias("cancel_pct"))


def cancel_rate_by_slot_and_weekend(fs: DataFrame) -> DataFrame:
    """Cancel and no-driver rates per time slot on weekdays and weekends."""
    g = (fs.filter(F.col("time_slot").isNotNull()).groupBy("time_slot", "is_weekend")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_cancelled")).alias("cancelled"),
                E.count_where(F.col("booking_status") == S.NO_DRIVER_FOUND).alias("ndf")))
    b = F.col("bookings")
    return g.select("time_slot", E.slot_order("time_slot").cast("int").alias("slot_order"),
                    "is_weekend", "bookings", "cancelled",
                    E.pct(F.col("cancelled"), b).alias("cancel_pct"), "ndf",
                    E.pct(F.col("ndf"), b).alias("ndf_pct"))


# ---------------------------------------------------------------- time of demand

def hourly_stats(fs: DataFrame) -> DataFrame:
    """Bookings, completions, cancellations, wait and fare per hour of day."""
    g = (fs.filter(F.col("hour").isNotNull()).groupBy("hour")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                E.count_where(F.col("is_cancelled")).alias("cancelled"),
                F.avg("avg_vtat").alias("avg_vtat"), F.avg("booking_value").alias("avg_fare")))
    return g.withColumns({
        "completion_rate_pct": E.pct(F.col("completed"), F.col("bookings")),
        "cancel_rate_pct": E.pct(F.col("cancelled"), F.col("bookings"))})


def weekday_stats(fs: DataFrame) -> DataFrame:
    """Per weekday: bookings, completions, value and value per completed ride."""
    g = (fs.filter(F.col("day_name").isNotNull()).groupBy("day_name", "day_of_week")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                E.sum_or_zero("booking_value").alias("gbv")))
    return g.select("day_name", "day_of_week", "bookings", "completed", "gbv",
                    E.pct(F.col("completed"), F.col("bookings")).alias("completion_rate_pct"),
                    E.safe_div(F.col("gbv"), F.col("completed")).alias("avg_fare"))


def monthly_stats(fs: DataFrame) -> DataFrame:
    """The monthly report: bookings, completions, value, mean fare, completion rate."""
    g = (fs.filter(F.col("month").isNotNull()).groupBy("month", "month_name")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                E.sum_or_zero("booking_value").alias("gbv"), F.avg("booking_value").alias("avg_fare")))
    return g.withColumn("completion_rate_pct", E.pct(F.col("completed"), F.col("bookings")))


def slot_stats(fs: DataFrame) -> DataFrame:
    """Per time slot: bookings, completions, wait, fare and driver rating."""
    g = (fs.filter(F.col("time_slot").isNotNull()).groupBy("time_slot")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                F.avg("avg_vtat").alias("avg_vtat"), F.avg("booking_value").alias("avg_fare"),
                F.avg("driver_rating").alias("avg_driver_rating")))
    return g.select("time_slot", E.slot_order("time_slot").cast("int").alias("slot_order"),
                    "bookings", "completed", "avg_vtat", "avg_fare", "avg_driver_rating",
                    E.pct(F.col("completed"), F.col("bookings")).alias("completion_rate_pct"))


def weekend_vs_weekday(fs: DataFrame) -> DataFrame:
    """Weekend against weekday: volume, value, fare and bookings per day."""
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    g = (fs.groupBy(day_type.alias("day_type"))
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                E.sum_or_zero("booking_value").alias("gbv"), F.avg("booking_value").alias("avg_fare"),
                F.count_distinct("date_only").alias("_days")))
    return g.select("day_type", "bookings", "completed", "gbv", "avg_fare",
                    E.pct(F.col("completed"), F.col("bookings")).alias("completion_rate_pct"),
                    E.safe_div(F.col("bookings"), F.col("_days")).alias("bookings_per_day"))


def hour_weekday_heatmap(fs: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Bookings for every (hour, weekday) cell, 0 where none."""
    spark = spark or fs.sparkSession
    counts = (fs.filter(F.col("booking_ts").isNotNull()).groupBy("hour", "day_of_week")
                .agg(F.count(F.lit(1)).alias("bookings")))
    cells = spark.range(24 * 7).select((F.col("id") % 24).cast("int").alias("hour"),
                                       (F.col("id") / 24).cast("int").alias("day_of_week"))
    return (cells.join(counts, ["hour", "day_of_week"], "left")
                 .select("hour", "day_of_week",
                         F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings")))


def gap_index_hour_weekday(fs: DataFrame) -> DataFrame:
    """Bookings per completed ride for every (weekday, hour) present."""
    g = (fs.filter(F.col("booking_ts").isNotNull()).groupBy("day_of_week", "day_name", "hour")
           .agg(F.count(F.lit(1)).alias("bookings"), E.count_where(F.col("is_completed")).alias("completed")))
    gi = F.round(F.col("bookings") / F.greatest(F.col("completed"), F.lit(1)), 2)
    return g.select("day_of_week", "day_name", "hour", "bookings", "completed",
                    gi.alias("gap_index"), (gi > 1.5).alias("low_completion"))


# ---------------------------------------------------------------- vehicles and fares

def vehicle_supply_demand(fs: DataFrame) -> DataFrame:
    """Per vehicle type: completions, no-driver and cancellation counts and rates, waits."""
    g = (fs.filter(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
           .agg(F.count(F.lit(1)).alias("total_bookings"), E.count_where(F.col("is_completed")).alias("completed"),
                E.count_where(F.col("booking_status") == S.NO_DRIVER_FOUND).alias("ndf"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_DRIVER).alias("cancelled_driver"),
                E.count_where(F.col("booking_status") == S.CANCELLED_BY_CUSTOMER).alias("cancelled_cust"),
                F.avg("avg_vtat").alias("avg_vtat"), F.avg("avg_ctat").alias("avg_ctat")))
    t = F.col("total_bookings")
    return g.withColumns({
        "completion_rate_pct": E.pct(F.col("completed"), t),
        "ndf_rate_pct": E.pct(F.col("ndf"), t),
        "driver_cancel_pct": E.pct(F.col("cancelled_driver"), t),
        "cust_cancel_pct": E.pct(F.col("cancelled_cust"), t)})


def fare_box_stats(fs: DataFrame) -> DataFrame:
    """Box-plot summary of completed fares per vehicle type, with Tukey fences."""
    d = fs.filter(F.col("is_completed") & F.col("booking_value").isNotNull() & F.col("vehicle_type").isNotNull())
    counts = value_counts(d, "booking_value", ["vehicle_type"])
    g = distribution(counts, ["vehicle_type"]).select(
        "vehicle_type", "n", "mean", "std", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")
    iqr = F.col("q3") - F.col("q1")
    g = g.withColumns({"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})
    outside = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    out = (counts.join(g.select("vehicle_type", "lower_fence", "upper_fence"), "vehicle_type").groupBy("vehicle_type")
                 .agg(outside(F.col("x") < F.col("lower_fence")).alias("outliers_low"), outside(F.col("x") > F.col("upper_fence")).alias("outliers_high")))
    return g.join(out, "vehicle_type", "left")


def fare_by_slot(fs: DataFrame) -> DataFrame:
    """Mean completed fare per time slot, in day order."""
    g = (fs.filter(F.col("is_completed") & F.col("time_slot").isNotNull()).groupBy("time_slot")
           .agg(F.count(F.lit(1)).alias("rides"), F.avg("booking_value").alias("avg_fare")))
    return g.select("time_slot", E.slot_order("time_slot").cast("int").alias("slot_order"),
                    "rides", "avg_fare")


def vehicle_service_quality(fs: DataFrame) -> DataFrame:
    """Ratings, distance, fare and value per completed ride by vehicle type."""
    g = (fs.filter(F.col("is_completed") & F.col("vehicle_type").isNotNull()).groupBy("vehicle_type")
           .agg(F.count(F.lit(1)).alias("completed"), F.avg("driver_rating").alias("avg_driver_rating"),
                F.avg("customer_rating").alias("avg_customer_rating"),
                F.avg("ride_distance").alias("avg_ride_distance"),
                F.avg("booking_value").alias("avg_booking_value"),
                E.sum_or_zero("booking_value").alias("gbv")))
    return g.withColumn("gbv_per_completed_ride", E.safe_div(F.col("gbv"), F.col("completed")))


def fare_distribution_by_slot(fs: DataFrame) -> DataFrame:
    """Exact distribution of completed fares per time slot."""
    d = fs.filter(F.col("is_completed") & F.col("booking_value").isNotNull() & F.col("time_slot").isNotNull())
    g = distribution(value_counts(d, "booking_value", ["time_slot"]), ["time_slot"])
    return g.select("time_slot", E.slot_order("time_slot").cast("int").alias("slot_order"),
                    "n", "mean", "std", "min", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


# ---------------------------------------------------------------- places and zones

def zone_volume(fs: DataFrame) -> DataFrame:
    """Bookings per pickup zone with shares ('Unknown' for unmapped places)."""
    g = fs.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("bookings"))
    return g.withColumn("share_pct", M.share_of_total("bookings"))


def location_performance(fs: DataFrame) -> DataFrame:
    """Per pickup place: rides, completions, fare, wait and no-driver rates."""
    g = (fs.filter(F.col("pickup_location").isNotNull()).groupBy("pickup_location")
           .agg(F.count(F.lit(1)).alias("total_rides"), E.count_where(F.col("is_completed")).alias("completed"),
                F.avg("booking_value").alias("avg_booking_value"), F.avg("avg_vtat").alias("avg_vtat"),
                E.count_where(F.col("booking_status") == S.NO_DRIVER_FOUND).alias("ndf_count")))
    t = F.col("total_rides")
    return g.withColumns({"completion_rate_pct": E.pct(F.col("completed"), t),
                          "ndf_rate_pct": E.pct(F.col("ndf_count"), t)})


def worst_supply_locations(perf: DataFrame, min_rides: int = 100, n: int = 10) -> DataFrame:
    """Places with the highest no-driver rate among those with enough rides."""
    top = M.top_n(perf.filter(F.col("total_rides") >= min_rides),
                  [F.col("ndf_rate_pct").desc(), F.col("total_rides").desc(),
                   F.col("pickup_location").asc()], n)
    return top.select(F.col("rank").cast("int"), "pickup_location", "total_rides", "ndf_count",
                      "ndf_rate_pct")


def zone_flow(fs: DataFrame) -> DataFrame:
    """Trips between pickup and drop zones in long form, with intra-zone share."""
    g = fs.groupBy("pickup_zone", "drop_zone").agg(F.count(F.lit(1)).alias("bookings"))
    intra = F.col("pickup_zone") == F.col("drop_zone")
    from pyspark.sql import Window
    w = Window.partitionBy()
    total = F.sum("bookings").over(w)
    return g.select("pickup_zone", "drop_zone", "bookings", intra.alias("intra_zone"),
                    E.pct(F.col("bookings"), total).alias("share_pct"),
                    E.pct(F.sum(F.when(intra, F.col("bookings")).otherwise(0)).over(w), total)
                    .alias("intra_share_pct"))


def location_zone_gbv(fs: DataFrame) -> DataFrame:
    """Completed value and fare per km by pickup place and by pickup zone, ranked."""
    g = M.by_dimensions(fs.filter(F.col("is_completed")),
                        {"location": "pickup_location", "zone": "pickup_zone"},
                        [F.count(F.lit(1)).alias("rides"), E.sum_or_zero("booking_value").alias("gbv"),
                         F.avg("fare_per_km").alias("avg_fare_per_km")],
                        dim_col="level", value_col="key_value")
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("level")
                               .orderBy(F.col("gbv").desc(), F.col("key_value").asc()))
    return g.withColumn("rank", rank.cast("int"))


def fare_per_km_by_zone_and_vehicle(fs: DataFrame) -> DataFrame:
    """Mean fare per km of completed rides per pickup zone and vehicle type, against the type's mean everywhere."""
    rides = fs.filter(F.col("is_completed") & F.col("vehicle_type").isNotNull())
    cells = rides.groupBy("pickup_zone", "vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"), F.count("fare_per_km").alias("priced_rides"),
        F.sum("fare_per_km").alias("_sum"))
    everywhere = Window.partitionBy("vehicle_type")
    cells = cells.withColumns({
        "avg_fare_per_km": E.safe_div(F.col("_sum"), F.col("priced_rides")),
        "vehicle_avg_fare_per_km": E.safe_div(F.sum("_sum").over(everywhere),
                                              F.sum("priced_rides").over(everywhere))})
    return cells.drop("_sum").withColumn(
        "price_index", E.safe_div(F.col("avg_fare_per_km"), F.col("vehicle_avg_fare_per_km")))


def driver_rating_by_zone_and_slot(fs: DataFrame) -> DataFrame:
    """Mean driver rating and share of ratings below 4.0 per pickup zone and time slot."""
    rated = fs.filter(F.col("is_completed") & F.col("driver_rating").isNotNull() & F.col("time_slot").isNotNull())
    low = E.count_where(F.col("driver_rating") < 4.0)
    return rated.groupBy("pickup_zone", "time_slot").agg(
        F.count(F.lit(1)).alias("rated_rides"), F.avg("driver_rating").alias("avg_driver_rating"),
        low.alias("low_rated"), E.pct(low, F.count(F.lit(1))).alias("low_rated_pct"))


def driver_performance(offers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Offers, acceptances, completions and cancellations per driver.

    Repeated offers and repeated booking rows count once. Bookings are
    cleaned rows with booking_id and booking_status; only accepted offers
    for a known booking count as taken.
    """
    once = offers.select("offer_id", "driver_id", "booking_id", "response").dropDuplicates(["offer_id"])
    accepted = F.coalesce(F.col("response") == "accepted", F.lit(False))
    totals = once.groupBy("driver_id").agg(F.count(F.lit(1)).alias("offers"), E.count_where(accepted).alias("accepted"))
    has = lambda status: F.coalesce(F.max((F.col("booking_status") == status).cast("int")), F.lit(0))
    outcome = bookings.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        has(S.COMPLETED).alias("_done"), has("Cancelled by Driver").alias("_dropped"))
    taken = (once.filter(accepted).select("driver_id", "booking_id").distinct().join(outcome, "booking_id")
                 .groupBy("driver_id").agg(F.count(F.lit(1)).alias("_taken"), F.sum("_done").alias("_done"),
                                           F.sum("_dropped").alias("_dropped")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return totals.join(taken, "driver_id", "left").select(
        "driver_id", "offers", "accepted", E.pct(F.col("accepted"), F.col("offers")).alias("acceptance_pct"),
        count("_taken").alias("taken"), count("_done").alias("completed"), count("_dropped").alias("driver_cancelled"),
        E.pct(F.col("_dropped"), F.col("_taken")).alias("driver_cancel_pct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FAILURE_LANDSCAPE_SQL = _FS + """
, k AS (SELECT * FROM (VALUES ('Cancelled by Customer', 1, true), ('Cancelled by Driver', 2, true),
                              ('No Driver Found', 3, true), ('Incomplete', 4, false))
        AS k(failure_kind, kind_order, in_dashboard_total)),
  tot AS (SELECT count(*) AS total,
                 count_if(booking_status IN ('Cancelled by Customer', 'Cancelled by Driver',
                                             'No Driver Found', 'Incomplete')) AS fails FROM fs)
SELECT failure_kind, kind_order,
       (SELECT count(*) FROM fs WHERE booking_status = failure_kind) AS bookings,
       (SELECT count(*) FROM fs WHERE booking_status = failure_kind) * 100.0 / total AS pct_of_total,
       total AS total_bookings, fails * 100.0 / total AS failure_rate_pct, in_dashboard_total
FROM k, tot"""

CANCEL_WAIT_GAP_SQL = _FS + """
SELECT count(avg_vtat) AS dispatched, avg(avg_vtat) AS avg_vtat_all,
       count_if(booking_status = 'Cancelled by Customer' AND avg_vtat IS NOT NULL) AS cust_cancelled,
       avg(CASE WHEN booking_status = 'Cancelled by Customer' THEN avg_vtat END) AS avg_vtat_cust_cancel,
       avg(CASE WHEN booking_status = 'Cancelled by Customer' THEN avg_vtat END) - avg(avg_vtat) AS difference_min
FROM fs"""

MONTHLY_CANCEL_RATES_SQL = _FS + """
SELECT month, count(*) AS bookings, count_if(booking_status = 'Cancelled by Customer') AS cust_cancelled,
       count_if(is_cancelled) AS cancelled,
       count_if(booking_status = 'Cancelled by Customer') * 100.0 / count(*) AS cust_cancel_pct,
       count_if(is_cancelled) * 100.0 / count(*) AS cancel_pct
FROM fs WHERE month IS NOT NULL GROUP BY month"""

CANCEL_RATE_BY_PARTY_AND_VEHICLE_SQL = _FS + """
SELECT vehicle_type, count(*) AS total,
       count_if(booking_status = 'Cancelled by Customer') AS canc_cust,
       count_if(booking_status = 'Cancelled by Driver') AS canc_drv,
       count_if(booking_status = 'Cancelled by Customer') * 100.0 / count(*) AS cust_pct,
       count_if(booking_status = 'Cancelled by Driver') * 100.0 / count(*) AS drv_pct,
       count_if(booking_status = 'Cancelled by Customer') * 100.0 / count(*)
         + count_if(booking_status = 'Cancelled by Driver') * 100.0 / count(*) AS cancel_pct
FROM fs WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""

_SLOT_ORDER_SQL = """CASE time_slot WHEN 'Early Morning' THEN 1 WHEN 'Morning' THEN 2
  WHEN 'Afternoon' THEN 3 WHEN 'Evening' THEN 4 WHEN 'Night' THEN 5 WHEN 'Late Night' THEN 6 END"""

CANCEL_RATE_BY_SLOT_AND_WEEKEND_SQL = _FS + f"""
SELECT time_slot, {_SLOT_ORDER_SQL} AS slot_order, is_weekend, count(*) AS bookings,
       count_if(is_cancelled) AS cancelled, count_if(is_cancelled) * 100.0 / count(*) AS cancel_pct,
       count_if(booking_status = 'No Driver Found') AS ndf,
       count_if(booking_status = 'No Driver Found') * 100.0 / count(*) AS ndf_pct
FROM fs WHERE time_slot IS NOT NULL GROUP BY time_slot, is_weekend"""

HOURLY_STATS_SQL = _FS + """
SELECT hour, count(*) AS bookings, count_if(is_completed) AS completed, count_if(is_cancelled) AS cancelled,
       avg(avg_vtat) AS avg_vtat, avg(booking_value) AS avg_fare,
       count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct,
       count_if(is_cancelled) * 100.0 / count(*) AS cancel_rate_pct
FROM fs WHERE hour IS NOT NULL GROUP BY hour"""

WEEKDAY_STATS_SQL = _FS + """
SELECT day_name, day_of_week, count(*) AS bookings, count_if(is_completed) AS completed,
       coalesce(sum(booking_value), 0) AS gbv, count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct,
       CASE WHEN count_if(is_completed) > 0 THEN coalesce(sum(booking_value), 0) / count_if(is_completed) END AS avg_fare
FROM fs WHERE day_name IS NOT NULL GROUP BY day_name, day_of_week"""

MONTHLY_STATS_SQL = _FS + """
SELECT month, month_name, count(*) AS bookings, count_if(is_completed) AS completed,
       coalesce(sum(booking_value), 0) AS gbv, avg(booking_value) AS avg_fare,
       count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct
FROM fs WHERE month IS NOT NULL GROUP BY month, month_name"""

SLOT_STATS_SQL = _FS + f"""
SELECT time_slot, {_SLOT_ORDER_SQL} AS slot_order, count(*) AS bookings,
       count_if(is_completed) AS completed, avg(avg_vtat) AS avg_vtat, avg(booking_value) AS avg_fare,
       avg(driver_rating) AS avg_driver_rating, count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct
FROM fs WHERE time_slot IS NOT NULL GROUP BY time_slot"""

WEEKEND_VS_WEEKDAY_SQL = _FS + """
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS bookings,
       count_if(is_completed) AS completed, coalesce(sum(booking_value), 0) AS gbv,
       avg(booking_value) AS avg_fare, count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct,
       count(*) * 1.0 / count(DISTINCT date_only) AS bookings_per_day
FROM fs GROUP BY 1"""

HOUR_WEEKDAY_HEATMAP_SQL = _FS + """
SELECT h.hour, d.day_of_week,
       (SELECT count(*) FROM fs WHERE fs.booking_ts IS NOT NULL AND fs.hour = h.hour
                                  AND fs.day_of_week = d.day_of_week) AS bookings
FROM range(24) h(hour), range(7) d(day_of_week)"""

GAP_INDEX_HOUR_WEEKDAY_SQL = _FS + """
SELECT day_of_week, day_name, hour, count(*) AS bookings, count_if(is_completed) AS completed,
       round(count(*) * 1.0 / greatest(count_if(is_completed), 1), 2) AS gap_index,
       round(count(*) * 1.0 / greatest(count_if(is_completed), 1), 2) > 1.5 AS low_completion
FROM fs WHERE booking_ts IS NOT NULL GROUP BY day_of_week, day_name, hour"""

VEHICLE_SUPPLY_DEMAND_SQL = _FS + """
SELECT vehicle_type, count(*) AS total_bookings, count_if(is_completed) AS completed,
       count_if(booking_status = 'No Driver Found') AS ndf,
       count_if(booking_status = 'Cancelled by Driver') AS cancelled_driver,
       count_if(booking_status = 'Cancelled by Customer') AS cancelled_cust,
       avg(avg_vtat) AS avg_vtat, avg(avg_ctat) AS avg_ctat,
       count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct,
       count_if(booking_status = 'No Driver Found') * 100.0 / count(*) AS ndf_rate_pct,
       count_if(booking_status = 'Cancelled by Driver') * 100.0 / count(*) AS driver_cancel_pct,
       count_if(booking_status = 'Cancelled by Customer') * 100.0 / count(*) AS cust_cancel_pct
FROM fs WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""

FARE_BY_SLOT_SQL = _FS + f"""
SELECT time_slot, {_SLOT_ORDER_SQL} AS slot_order, count(*) AS rides, avg(booking_value) AS avg_fare
FROM fs WHERE is_completed AND time_slot IS NOT NULL GROUP BY time_slot"""

VEHICLE_SERVICE_QUALITY_SQL = _FS + """
SELECT vehicle_type, count(*) AS completed, avg(driver_rating) AS avg_driver_rating,
       avg(customer_rating) AS avg_customer_rating, avg(ride_distance) AS avg_ride_distance,
       avg(booking_value) AS avg_booking_value, coalesce(sum(booking_value), 0) AS gbv,
       coalesce(sum(booking_value), 0) / count(*) AS gbv_per_completed_ride
FROM fs WHERE is_completed AND vehicle_type IS NOT NULL GROUP BY vehicle_type"""

FARE_DISTRIBUTION_BY_SLOT_SQL = _FS + f"""
SELECT time_slot, {_SLOT_ORDER_SQL} AS slot_order, count(*) AS n, avg(booking_value) AS mean,
       stddev_samp(booking_value) AS std, min(booking_value) AS min,
       quantile_cont(booking_value, 0.25) AS q1, quantile_cont(booking_value, 0.5) AS median,
       quantile_cont(booking_value, 0.75) AS q3, max(booking_value) AS max
FROM fs WHERE is_completed AND booking_value IS NOT NULL AND time_slot IS NOT NULL GROUP BY time_slot"""

ZONE_VOLUME_SQL = _FS + """
SELECT pickup_zone, count(*) AS bookings, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM fs GROUP BY pickup_zone"""

LOCATION_PERFORMANCE_SQL = _FS + """
SELECT pickup_location, count(*) AS total_rides, count_if(is_completed) AS completed,
       avg(booking_value) AS avg_booking_value, avg(avg_vtat) AS avg_vtat,
       count_if(booking_status = 'No Driver Found') AS ndf_count,
       count_if(is_completed) * 100.0 / count(*) AS completion_rate_pct,
       count_if(booking_status = 'No Driver Found') * 100.0 / count(*) AS ndf_rate_pct
FROM fs WHERE pickup_location IS NOT NULL GROUP BY pickup_location"""

ZONE_FLOW_SQL = _FS + """
SELECT pickup_zone, drop_zone, count(*) AS bookings, pickup_zone = drop_zone AS intra_zone,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       sum(CASE WHEN pickup_zone = drop_zone THEN count(*) ELSE 0 END) OVER () * 100.0
         / sum(count(*)) OVER () AS intra_share_pct
FROM fs GROUP BY pickup_zone, drop_zone"""
