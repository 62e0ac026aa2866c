"""Forecasts from past bookings: hourly demand per zone and customers who will book again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.plans.predictive import TEST_START, TRAIN_END

FORECAST_END = dt.datetime(2024, 12, 30, 23)


def _moment(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def zone_demand_forecast(fs: DataFrame, zones: DataFrame, past_end=TRAIN_END, start=TEST_START,
                         end=FORECAST_END) -> DataFrame:
    """Expected and actual bookings per zone and hour of the forecast period.

    The forecast is the zone's past mean for that hour of the day, times how busy that weekday is
    against an average day. Hours and zones without past bookings get 0.
    """
    hourly = (fs.where("booking_ts IS NOT NULL")
                .groupBy("pickup_zone", F.date_trunc("hour", "booking_ts").cast("timestamp_ntz").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("bookings")))
    past = hourly.where(F.col("hour_start") <= _moment(past_end))
    by_hour = past.groupBy("pickup_zone", F.hour("hour_start").alias("hour")).agg(F.sum("bookings").alias("in_hour"))
    by_weekday = past.groupBy(F.weekday("hour_start").alias("weekday")).agg(F.sum("bookings").alias("in_weekday"))
    # The calendar of the past: one row per weekday, with the days that it and the whole past have.
    days = (past.agg(F.to_date(F.min("hour_start")).alias("first"))
                .select(F.explode(F.sequence("first", F.to_date(_moment(past_end)))).alias("day"))
                .groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("weekdays")))
    totals = (days.join(by_weekday, "weekday", "left").groupBy()
                  .agg(F.sum("weekdays").alias("all_days"), F.sum("in_weekday").alias("in_all"),
                       F.collect_list(F.struct("weekday", "weekdays", "in_weekday")).alias("week"))
                  .select("all_days", "in_all", F.explode("week").alias("w")).select("all_days", "in_all", "w.*"))
    busy = totals.select("weekday", "all_days", (F.coalesce("in_weekday", F.lit(0)) / F.col("weekdays")
                                                 / (F.col("in_all") / F.col("all_days"))).alias("busy"))
    names = (zones.select(F.col("zone").alias("pickup_zone")).where("pickup_zone IS NOT NULL")
                  .union(fs.sparkSession.createDataFrame([(S.ZONE_UNKNOWN,)], "pickup_zone string")).distinct())
    hours = F.sequence(_moment(start), _moment(end), F.expr("INTERVAL 1 HOUR"))
    grid = names.withColumn("hour_start", F.explode(hours)).withColumns(
        {"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    expected = F.col("in_hour") / F.col("all_days") * F.col("busy")
    return (grid.join(hourly, ["pickup_zone", "hour_start"], "left").join(by_hour, ["pickup_zone", "hour"], "left")
                .join(busy, "weekday", "left")
                .select("pickup_zone", "hour_start", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
                        F.coalesce(expected, F.lit(0.0)).alias("forecast_bookings")))


HISTORY_FEATURES = ["log_bookings", "log_completed", "log_cancelled", "log_days_since_last", "log_days_since_first",
                    "log_recent"]


def _histories(rows: DataFrame, moment: dt.datetime, days: int) -> DataFrame:
    """Customers with a completed ride by ``moment``: their history up to it and whether they book in the next days."""
    t, at = F.col("booking_ts"), _moment(moment)
    before, soon = t <= at, (t > at) & (t <= _moment(moment + dt.timedelta(days=days)))

    def days_since(ts: str) -> F.Column:
        return F.log1p(F.timestamp_diff("SECOND", F.col(ts), at) / 86400)

    g = rows.groupBy("customer_id").agg(
        E.count_where(before).alias("prior_bookings"), F.max(F.when(before, t)).alias("last_booking_ts"),
        F.min(F.when(before, t)).alias("first_ts"), E.count_where(before & F.col("is_completed")).alias("completed"),
        E.count_where(before & F.col("is_cancelled")).alias("cancelled"),
        E.count_where(before & (t > _moment(moment - dt.timedelta(days=days)))).alias("recent"),
        F.max(F.coalesce(soon, F.lit(False)).cast("int")).alias("rebooked"))
    return g.where("completed > 0").withColumns({
        "log_bookings": F.log1p("prior_bookings"), "log_completed": F.log1p("completed"),
        "log_cancelled": F.log1p("cancelled"), "log_recent": F.log1p("recent"),
        "log_days_since_last": days_since("last_booking_ts"), "log_days_since_first": days_since("first_ts")})


def customer_churn_scores(fs: DataFrame, model_path: str, moment: dt.datetime = TRAIN_END, days: int = 60) -> DataFrame:
    """Chance that each customer with a completed ride books again within ``days`` of ``moment``.

    A logistic model learns from the customers' state ``days`` earlier, whose outcome is known by
    ``moment``, and is saved to ``model_path``. Later bookings only affect the column ``rebooked``.
    """
    rows = fs.where("customer_id IS NOT NULL AND booking_ts IS NOT NULL")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="rebooked", regParam=0.001)]).fit(
            _histories(rows, moment - dt.timedelta(days=days), days))
    model.write().overwrite().save(model_path)
    return model.transform(_histories(rows, moment, days)).select(
        "customer_id", "prior_bookings", "last_booking_ts", "rebooked",
        vector_to_array("probability")[1].alias("rebook_probability"))
