"""Inputs of the jobs, built lazily from the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsight.operators import clean as C
from tripsight.operators import features as FS
from tripsight.sources import tables


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows before quarantine (every export row)."""
    return C.typed_bookings(tables.bookings(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows without the quarantined ones."""
    return C.kept_rows(typed(spark, data_dir))


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-store rows for the export in ``data_dir``."""
    return FS.build_feature_store(cleaned(spark, data_dir), tables.zones(spark, data_dir))


# DuckDB SQL that states the feature store (over views ride_bookings and
# location_zones); report SQL starts with this WITH clause and selects from fs.
FEATURE_STORE_SQL = r"""
WITH m AS (
  SELECT
    NULLIF(NULLIF(booking_date, 'null'), '') AS booking_date,
    NULLIF(NULLIF(booking_time, 'null'), '') AS booking_time,
    NULLIF(NULLIF(booking_id, 'null'), '') AS booking_id,
    NULLIF(NULLIF(booking_status, 'null'), '') AS booking_status,
    NULLIF(NULLIF(customer_id, 'null'), '') AS customer_id,
    NULLIF(NULLIF(vehicle_type, 'null'), '') AS vehicle_type,
    NULLIF(NULLIF(pickup_location, 'null'), '') AS pickup_location,
    NULLIF(NULLIF(drop_location, 'null'), '') AS drop_location,
    NULLIF(NULLIF(avg_vtat, 'null'), '') AS avg_vtat,
    NULLIF(NULLIF(avg_ctat, 'null'), '') AS avg_ctat,
    NULLIF(NULLIF(booking_value, 'null'), '') AS booking_value,
    NULLIF(NULLIF(ride_distance, 'null'), '') AS ride_distance,
    NULLIF(NULLIF(driver_ratings, 'null'), '') AS driver_ratings,
    NULLIF(NULLIF(customer_rating, 'null'), '') AS customer_rating,
    NULLIF(NULLIF(payment_method, 'null'), '') AS payment_method,
    NULLIF(NULLIF(reason_for_cancelling_by_customer, 'null'), '') AS customer_cancel_reason,
    NULLIF(NULLIF(driver_cancellation_reason, 'null'), '') AS driver_cancel_reason,
    NULLIF(NULLIF(incomplete_rides_reason, 'null'), '') AS incomplete_reason
  FROM ride_bookings
), t AS (
  SELECT
    trim(booking_id, '"') AS booking_id,
    trim(customer_id, '"') AS customer_id,
    CASE WHEN regexp_full_match(trim(booking_date) || ' ' || trim(booking_time),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(trim(booking_date) || ' ' || trim(booking_time), '%Y-%m-%d %H:%M:%S')
    END AS booking_ts,
    booking_status, vehicle_type, pickup_location, drop_location,
    CASE WHEN isnan(TRY_CAST(avg_vtat AS DOUBLE)) THEN NULL ELSE TRY_CAST(avg_vtat AS DOUBLE) END AS avg_vtat,
    CASE WHEN isnan(TRY_CAST(avg_ctat AS DOUBLE)) THEN NULL ELSE TRY_CAST(avg_ctat AS DOUBLE) END AS avg_ctat,
    CASE WHEN isnan(TRY_CAST(booking_value AS DOUBLE)) THEN NULL ELSE TRY_CAST(booking_value AS DOUBLE) END AS booking_value,
    CASE WHEN isnan(TRY_CAST(ride_distance AS DOUBLE)) THEN NULL ELSE TRY_CAST(ride_distance AS DOUBLE) END AS ride_distance,
    CASE WHEN isnan(TRY_CAST(driver_ratings AS DOUBLE)) THEN NULL ELSE TRY_CAST(driver_ratings AS DOUBLE) END AS driver_rating,
    CASE WHEN isnan(TRY_CAST(customer_rating AS DOUBLE)) THEN NULL ELSE TRY_CAST(customer_rating AS DOUBLE) END AS customer_rating,
    payment_method, customer_cancel_reason, driver_cancel_reason, incomplete_reason
  FROM m
), c AS (
  SELECT * FROM t WHERE NOT coalesce(booking_status = 'Completed' AND booking_value IS NULL, false)
), z AS (
  SELECT location, min(zone) AS zone FROM location_zones GROUP BY location
), f AS (
  SELECT c.*,
    hour(booking_ts) AS hour,
    isodow(booking_ts) - 1 AS day_of_week,
    dayname(booking_ts) AS day_name,
    month(booking_ts) AS month,
    monthname(booking_ts) AS month_name,
    CAST(date_trunc('month', booking_ts) AS DATE) AS booking_month,
    CAST(booking_ts AS DATE) AS date_only,
    coalesce(isodow(booking_ts) >= 6, false) AS is_weekend,
    CASE WHEN hour(booking_ts) BETWEEN 0 AND 5 THEN 'Early Morning'
         WHEN hour(booking_ts) BETWEEN 6 AND 10 THEN 'Morning'
         WHEN hour(booking_ts) BETWEEN 11 AND 14 THEN 'Afternoon'
         WHEN hour(booking_ts) BETWEEN 15 AND 19 THEN 'Evening'
         WHEN hour(booking_ts) BETWEEN 20 AND 22 THEN 'Night'
         WHEN hour(booking_ts) = 23 THEN 'Late Night' END AS time_slot,
    CASE WHEN booking_value IS NOT NULL AND ride_distance > 0 THEN booking_value / ride_distance END AS fare_per_km,
    coalesce(booking_status = 'Completed', false) AS is_completed,
    coalesce(booking_status IN ('Cancelled by Customer', 'Cancelled by Driver'), false) AS is_cancelled,
    pickup_location || ' → ' || drop_location AS route,
    coalesce(zp.zone, 'Unknown') AS pickup_zone,
    coalesce(zd.zone, 'Unknown') AS drop_zone
  FROM c
  LEFT JOIN z zp ON c.pickup_location = zp.location
  LEFT JOIN z zd ON c.drop_location = zd.location
), fs AS (
  SELECT f.*,
    CASE WHEN customer_id IS NOT NULL THEN min(booking_ts) OVER (PARTITION BY customer_id) END AS first_booking_date
  FROM f
)
"""
