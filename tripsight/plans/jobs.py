"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the ``ride_bookings``, ``location_zones``
and ``ride_requests`` Parquet tables. Jobs build their input lazily
(export -> cleaned rows -> feature store) so Catalyst prunes every column
and join a report does not need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsight.operators import clean as C
from tripsight.operators import features as FS
from tripsight.operators import places
from tripsight.operators.activity import add_days, rolling_active
from tripsight.plans import audit, customers, descriptive, diagnostic, inputs, operations
from tripsight.operators.history import add_customer_history
from tripsight.operators.merge import merge_export
from tripsight.operators.repositioning import driver_moves
from tripsight.plans import forecasts, predictive, prescriptive, segmentation
from tripsight.session import scratch_path
from tripsight.sources import sinks, tables
from tripsight.streaming import bookings as streams

Job = Callable[[SparkSession, str], DataFrame]


def on_feature_store(report: Callable[[DataFrame], DataFrame]) -> Job:
    """Job that runs ``report`` over the feature store of a data folder."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(inputs.feature_store(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def on_cleaned(report: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(inputs.cleaned(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def on_typed(report: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(inputs.typed(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def on_raw(report: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(tables.bookings(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# ---- ingest and audit
raw_missing_token_profile = on_raw(audit.raw_missing_token_profile)
id_quote_profile = on_raw(audit.id_quote_profile)
source_fingerprint = on_raw(tables.fingerprint)
outcome_fields_by_status = on_typed(audit.outcome_fields_by_status)
booking_validation_checks = on_typed(C.validation_checks)
duplicate_booking_records = on_typed(audit.duplicate_booking_records)
quarantine_completed_without_fare = on_typed(C.quarantined_rows)
clean_bookings = on_typed(C.kept_rows)
numeric_profile = on_cleaned(audit.numeric_profile)
numeric_histograms = on_cleaned(audit.numeric_histograms)
categorical_cardinality = on_cleaned(audit.categorical_cardinality)
month_coverage = on_cleaned(audit.month_coverage)
clean_null_profile = on_cleaned(audit.clean_null_profile)
residual_token_check = on_cleaned(audit.residual_token_check)
out_of_range_values = on_cleaned(audit.out_of_range_values)
approx_numeric_quantiles = on_cleaned(audit.approx_numeric_quantiles)
build_feature_store = on_feature_store(lambda fs: fs)
build_feature_store.__doc__ = "Every cleaned booking with its derived feature columns."


def merge_booking_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per booking of the export, whose half-years are merged one after the other as they would arrive."""
    rows = inputs.cleaned(spark, data_dir)
    later = F.coalesce(F.month("booking_ts") > 6, F.lit(False))
    first = scratch_path(spark, "bookings")
    merge_export(spark, rows.where(~later), first)
    return merge_export(spark, rows.where(later), scratch_path(spark, "bookings"), first)


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names without a zone, with how often each is used."""
    return FS.unmapped_locations(inputs.cleaned(spark, data_dir), tables.zones(spark, data_dir))


# ---- descriptive
status_distribution = on_feature_store(descriptive.status_distribution)
kpi_summary = on_feature_store(descriptive.kpi_summary)
monthly_completion = on_feature_store(descriptive.monthly_completion)
status_month_crosstab = on_feature_store(descriptive.status_month_crosstab)
vehicle_stats = on_feature_store(descriptive.vehicle_stats)
monthly_gbv = on_feature_store(descriptive.monthly_gbv)
gbv_by_vehicle_and_payment = on_feature_store(descriptive.gbv_by_vehicle_and_payment)
top_locations_and_routes = on_feature_store(descriptive.top_locations_and_routes)
payment_mix = on_feature_store(descriptive.payment_mix)
rating_and_wait_means = on_feature_store(descriptive.rating_and_wait_means)
dashboard_vehicle_table = on_feature_store(descriptive.dashboard_vehicle_table)
monthly_volume_change = on_feature_store(descriptive.monthly_volume_change)

# ---- diagnostic
cancellation_reasons = on_feature_store(diagnostic.cancellation_reasons)
cancel_rate_by_dimension = on_feature_store(diagnostic.cancel_rate_by_dimension)
cancel_rate_by_vtat_quartile = on_feature_store(diagnostic.cancel_rate_by_vtat_quartile)
no_driver_rate_by_dimension = on_feature_store(diagnostic.no_driver_rate_by_dimension)
incomplete_rate_by_dimension = on_feature_store(diagnostic.incomplete_rate_by_dimension)
wait_times_by_dimension = on_feature_store(diagnostic.wait_times_by_dimension)
low_rated_rides = on_feature_store(diagnostic.low_rated_rides)
metric_correlations = on_feature_store(diagnostic.metric_correlations)
fare_per_km_by_vehicle = on_feature_store(diagnostic.fare_per_km_by_vehicle)
route_gbv_concentration = on_feature_store(diagnostic.route_gbv_concentration)
vehicle_diagnostics = on_feature_store(diagnostic.vehicle_diagnostics)
cancel_rate_by_pickup_zone = on_feature_store(diagnostic.cancel_rate_by_pickup_zone)
wait_times_by_pickup_zone = on_feature_store(diagnostic.wait_times_by_pickup_zone)
wait_distribution_by_dimension = on_feature_store(diagnostic.wait_distribution_by_dimension)
low_rated_routes = on_feature_store(diagnostic.low_rated_routes)
wait_vs_rating_bands = on_feature_store(diagnostic.wait_vs_rating_bands)

# ---- cancellations, time, vehicles, places
failure_landscape = on_feature_store(operations.failure_landscape)
cancellations_by_vehicle_and_slot = on_feature_store(operations.cancellations_by_vehicle_and_slot)
cancel_wait_gap = on_feature_store(operations.cancel_wait_gap)
monthly_cancel_rates = on_feature_store(operations.monthly_cancel_rates)
cancel_rate_by_party_and_vehicle = on_feature_store(operations.cancel_rate_by_party_and_vehicle)
cancel_rate_by_slot_and_weekend = on_feature_store(operations.cancel_rate_by_slot_and_weekend)
hourly_stats = on_feature_store(operations.hourly_stats)
weekday_stats = on_feature_store(operations.weekday_stats)
monthly_stats = on_feature_store(operations.monthly_stats)
slot_stats = on_feature_store(operations.slot_stats)
weekend_vs_weekday = on_feature_store(operations.weekend_vs_weekday)
hour_weekday_heatmap = on_feature_store(operations.hour_weekday_heatmap)
gap_index_hour_weekday = on_feature_store(operations.gap_index_hour_weekday)
vehicle_supply_demand = on_feature_store(operations.vehicle_supply_demand)
fare_box_stats = on_feature_store(operations.fare_box_stats)
fare_by_slot = on_feature_store(operations.fare_by_slot)
vehicle_service_quality = on_feature_store(operations.vehicle_service_quality)
fare_distribution_by_slot = on_feature_store(operations.fare_distribution_by_slot)
zone_volume = on_feature_store(operations.zone_volume)
location_performance = on_feature_store(operations.location_performance)
zone_flow = on_feature_store(operations.zone_flow)
location_zone_gbv = on_feature_store(operations.location_zone_gbv)


def worst_supply_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with the highest no-driver rate among places with at least 100 rides."""
    return operations.worst_supply_locations(
        operations.location_performance(inputs.feature_store(spark, data_dir)))


# ---- customers and cohorts
rides_per_customer_buckets = on_feature_store(customers.rides_per_customer_buckets)
rides_per_customer_distribution = on_feature_store(customers.rides_per_customer_distribution)
repeat_vs_one_time = on_feature_store(customers.repeat_vs_one_time)
approx_monthly_active_customers = on_feature_store(customers.approx_monthly_active_customers)
cohort_retention = on_feature_store(customers.cohort_retention)
cohort_gbv = on_feature_store(customers.cohort_gbv)
cohort_retention_by_vehicle = on_feature_store(customers.cohort_retention_by_vehicle)
reengagement_notices = on_cleaned(customers.reengagement_notices)
retained_customer_gbv = on_feature_store(customers.retained_customer_gbv)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention rate per month since first booking."""
    return customers.retention_curve(customers.cohort_retention(inputs.feature_store(spark, data_dir)))


def cohort_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-0 to month-1 drop, best cohort and early-versus-late trend."""
    return customers.cohort_findings(customers.cohort_retention(inputs.feature_store(spark, data_dir)))


def trip_attempt_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that customers tried to book, with their attempts and whether they got a ride."""
    return customers.trip_attempt_sessions(merge_booking_exports(spark, data_dir))


def request_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests with their customers' booking history at that moment."""
    return customers.request_customer_history(inputs.feature_store(spark, data_dir), tables.requests(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active customers; the second half-year is added to the stored days of the first."""
    rows, path = inputs.cleaned(spark, data_dir), scratch_path(spark, "active-customers")
    later = F.coalesce(F.month("booking_ts") > 6, F.lit(False))
    add_days(rows.where(~later), path)
    add_days(rows.where(later), path)
    return rolling_active(spark, path)


def suggest_place_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable zones of misspelt place names, for review."""
    return places.suggest_place_zones(unmapped_locations(spark, data_dir), tables.zones(spark, data_dir))


# ---- prescriptive
cancelled_revenue_upper_bound = on_feature_store(prescriptive.cancelled_revenue_upper_bound)
no_driver_hotspot_scenario = on_feature_store(prescriptive.no_driver_hotspot_scenario)
customer_cancel_reduction_scenario = on_feature_store(prescriptive.customer_cancel_reduction_scenario)
no_driver_reduction_scenario = on_feature_store(prescriptive.no_driver_reduction_scenario)
hourly_gap_index = on_feature_store(prescriptive.hourly_gap_index)
prescription_summary = on_feature_store(prescriptive.prescription_summary)
cash_heavy_routes = on_feature_store(prescriptive.cash_heavy_routes)
undersupplied_vehicles = on_feature_store(prescriptive.undersupplied_vehicles)


# ---- segmentation
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segment of every customer."""
    return segmentation.rfm_scores(inputs.feature_store(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and value of each RFM segment with its recommended action."""
    return segmentation.rfm_segment_summary(rfm_scores(spark, data_dir))


def segment_characterisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred vehicle, payment and slot, cancel rate and rating per RFM segment."""
    fs = inputs.feature_store(spark, data_dir)
    return segmentation.segment_characterisation(fs, segmentation.rfm_scores(fs))


customer_cluster_features = on_feature_store(segmentation.customer_cluster_features)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cluster of each customer, k chosen by silhouette."""
    return segmentation.customer_clusters(customer_cluster_features(spark, data_dir))


def customer_cluster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of the customer clustering for each number of clusters."""
    return segmentation.customer_cluster_selection(customer_cluster_features(spark, data_dir))


def cluster_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardised cluster features."""
    return segmentation.cluster_projection_2d(customer_cluster_features(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cluster features per k-means cluster."""
    feats = customer_cluster_features(spark, data_dir).cache()
    return segmentation.cluster_profiles(feats, segmentation.customer_clusters(feats))


fare_per_km_by_zone_and_vehicle = on_feature_store(operations.fare_per_km_by_zone_and_vehicle)
driver_rating_by_zone_and_slot = on_feature_store(operations.driver_rating_by_zone_and_slot)


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, acceptances, completions and cancellations per driver."""
    offers = spark.read.parquet(tables.table_path(data_dir, "driver_offers"))
    return operations.driver_performance(offers, inputs.typed(spark, data_dir))


def driver_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of idle drivers between zones per weekday and hour, with the fewest kilometres driven empty."""
    return driver_moves(inputs.feature_store(spark, data_dir))


def write_feature_store(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the feature store by booking month and read it back, so that reports needn't clean the export again."""
    sinks.write_table(inputs.feature_store(spark, data_dir), path, partition_by=["booking_month"])
    return spark.read.parquet(path)


def write_customer_store(spark: SparkSession, data_dir: str, table: str, path: str, buckets: int = 200) -> DataFrame:
    """Write the feature store as a table in buckets by customer.

    Joins and groups by customer_id then read it without a shuffle. Files are sorted by customer within a bucket. An
    account with very many bookings makes its bucket large; for work by month, ``write_feature_store`` suits better.
    """
    store = inputs.feature_store(spark, data_dir).repartition(buckets, "customer_id")
    store.write.bucketBy(buckets, "customer_id").sortBy("customer_id").option("path", path).saveAsTable(table)
    return spark.table(table)


# ---- predictive
def rolling_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-store row with the customer's earlier rides and their rates."""
    return add_customer_history(inputs.feature_store(spark, data_dir))


completion_split_profile = on_feature_store(predictive.completion_split_profile)
location_target_encoding = on_feature_store(predictive.location_target_encoding)


def completion_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-checked feature rows for predicting completion, written as a train and a test table."""
    matrix = predictive.completion_feature_matrix(inputs.feature_store(spark, data_dir))
    return predictive.write_feature_tables(matrix, scratch_path(spark, "completion-features"))


def feature_null_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed share where each completion feature is null versus present."""
    return predictive.feature_null_leak_audit(completion_feature_matrix(spark, data_dir))


def _data_version(spark: SparkSession, data_dir: str) -> tuple:
    """What a fitted model depends on: the application, the folder and the export's content."""
    return spark.sparkContext.applicationId, data_dir, *source_fingerprint(spark, data_dir).first()


def _completion(spark: SparkSession, data_dir: str):
    matrix = completion_feature_matrix(spark, data_dir)
    key = _data_version(spark, data_dir)
    models = predictive.fit_completion_models(matrix, cache_key=key, save_dir=scratch_path(spark, "completion-models"))
    return matrix, models


def completion_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row completion probabilities of the logistic and random-forest models."""
    matrix, models = _completion(spark, data_dir)
    return predictive.stored_scores(predictive.score_completion(matrix, models))


def completion_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, average precision, per-class precision/recall/F1 and confusion counts."""
    return predictive.completion_classifier_metrics(completion_classifiers(spark, data_dir))


def completion_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curve points of both completion models."""
    return predictive.completion_roc_pr_curves(completion_classifiers(spark, data_dir))


def model_comparison_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC bands and the second-stage decision."""
    return predictive.model_comparison_gate(completion_classifier_metrics(spark, data_dir))


def completion_auc_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between both completion models' AUC, with its 95 % interval."""
    return predictive.completion_auc_gap(*_completion(spark, data_dir))


def completion_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen random-forest features by impurity importance."""
    _, models = _completion(spark, data_dir)
    rows = predictive.feature_importances(models["random_forest"])
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def completion_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion probability of each test booking by boosted trees, with what each feature added to it.

    The model is saved, and beside it the mean contribution of each feature.
    """
    return predictive.completion_boosted_model(completion_feature_matrix(spark, data_dir), scratch_path(spark, "boosted-model"))


def _fare(spark: SparkSession, data_dir: str):
    matrix = predictive.fare_matrix(inputs.feature_store(spark, data_dir))
    key = _data_version(spark, data_dir)
    models = predictive.fit_fare_models(matrix, cache_key=key, save_dir=scratch_path(spark, "fare-models"))
    return matrix, predictive.fare_predictions(matrix, models)


def fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the linear and random-forest fare models."""
    matrix, preds = _fare(spark, data_dir)
    return predictive.fare_model_report(matrix, preds)


def fare_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted fare with the residual per model and test ride."""
    return _fare(spark, data_dir)[1]


def score_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion probability of each incoming ride request."""
    return predictive.score_ride_requests(inputs.feature_store(spark, data_dir),
                                          tables.requests(spark, data_dir))


def request_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fare of each ride request, from a saved fare model and place encoding."""
    path = scratch_path(spark, "fare-quotes")
    predictive.save_fare_quoting(inputs.feature_store(spark, data_dir), path)
    return predictive.request_fare_quotes(tables.requests(spark, data_dir), path)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual bookings per pickup zone and hour."""
    return forecasts.zone_demand_forecast(inputs.feature_store(spark, data_dir), tables.zones(spark, data_dir))


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer books again within 60 days."""
    return forecasts.customer_churn_scores(inputs.feature_store(spark, data_dir), scratch_path(spark, "churn-model"))


# The dashboard's reports that need only the feature store.
STORE_REPORTS = {
    "numeric_distributions": audit.numeric_profile,
    "vehicle_stats": descriptive.vehicle_stats,
    "vehicle_diagnostics": diagnostic.vehicle_diagnostics,
    "rfm_segments": segmentation.rfm_scores,
    "cohort_retention_rate": customers.cohort_retention,
    "cohort_gbv": customers.cohort_gbv,
    "location_performance": operations.location_performance,
    "zone_flow": operations.zone_flow,
    "vehicle_service_quality": operations.vehicle_service_quality,
    "monthly_stats": operations.monthly_stats,
    "prescriptions": prescriptive.prescription_summary,
}


def write_report_tables(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write every report that the dashboard reads as CSV and list them with their row counts, as read back.

    The feature store is written once, and the reports are built from it. A further run into
    the same folder replaces the reports.
    """
    store = write_feature_store(spark, data_dir, f"{out}/feature_store")
    key = _data_version(spark, data_dir)
    reports = {"data_quality_summary": raw_missing_token_profile(spark, data_dir)}
    reports |= {name: report(store) for name, report in STORE_REPORTS.items()}
    matrix = predictive.completion_feature_matrix(store)
    models = predictive.fit_completion_models(matrix, cache_key=key, save_dir=f"{out}/models")
    reports["ml_results_classification"] = predictive.completion_classifier_metrics(
        predictive.stored_scores(predictive.score_completion(matrix, models)))
    fares = predictive.fare_matrix(store)
    reports["ml_results_fare"] = predictive.fare_model_report(
        fares, predictive.fare_predictions(fares, predictive.fit_fare_models(fares, cache_key=key, save_dir=f"{out}/models")))
    features = segmentation.customer_cluster_features(store)
    sinks.write_report(segmentation.cluster_profiles(features, segmentation.customer_clusters(features)),
                       f"{out}/cluster_profiles")
    written = []
    for name, report in reports.items():
        sinks.write_report(report, f"{out}/{name}")
        written.append((name, sinks.read_report(spark, f"{out}/{name}", report.schema).count()))
    return spark.createDataFrame(written, "report string, row_count long")


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's reports to a new folder and list them with their row counts."""
    return write_report_tables(spark, data_dir, scratch_path(spark, "reports"))


# ---- streaming
def stream_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export as a stream of arriving files and return the cleaned rows.

    Output and progress go to a new folder under the session's shared
    checkpoint folder.
    """
    run = scratch_path(spark, "stream-clean")
    q = streams.start_clean_stream(spark, tables.table_path(data_dir, tables.BOOKINGS),
                                   f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return streams.read_stream_output(spark, f"{run}/out", "cleaned")


def stream_hourly_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly booking counts by status maintained from the arriving export stream."""
    run = scratch_path(spark, "stream-hourly")
    q = streams.start_hourly_counts_stream(spark, tables.table_path(data_dir, tables.BOOKINGS),
                                           f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return streams.read_hourly_counts(spark, f"{run}/out")


def stream_wait_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for customers and drivers whose vehicle takes too long to the pickup, from the arriving export stream."""
    run = scratch_path(spark, "stream-alerts")
    offers = spark.read.parquet(tables.table_path(data_dir, "driver_offers"))
    q = streams.start_wait_alert_stream(spark, tables.table_path(data_dir, tables.BOOKINGS), offers,
                                        f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return streams.read_wait_alerts(spark, f"{run}/out")
