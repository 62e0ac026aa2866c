"""Declared schemas, column names and value domains of the booking data."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw booking export, in file order. Every cell is text.
RAW_COLUMNS = [
    "booking_date", "booking_time", "booking_id", "booking_status", "customer_id",
    "vehicle_type", "pickup_location", "drop_location", "avg_vtat", "avg_ctat",
    "cancelled_rides_by_customer", "reason_for_cancelling_by_customer",
    "cancelled_rides_by_driver", "driver_cancellation_reason",
    "incomplete_rides", "incomplete_rides_reason", "booking_value",
    "ride_distance", "driver_ratings", "customer_rating", "payment_method",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Cleaned table: (name, Spark SQL type), in output order.
CLEAN_COLUMNS = [
    ("booking_id", "string"), ("customer_id", "string"), ("booking_ts", "timestamp_ntz"),
    ("date_str", "string"), ("time_str", "string"), ("booking_status", "string"),
    ("vehicle_type", "string"), ("pickup_location", "string"), ("drop_location", "string"),
    ("avg_vtat", "double"), ("avg_ctat", "double"),
    ("cancelled_by_customer", "tinyint"), ("customer_cancel_reason", "string"),
    ("cancelled_by_driver", "tinyint"), ("driver_cancel_reason", "string"),
    ("incomplete", "tinyint"), ("incomplete_reason", "string"),
    ("booking_value", "double"), ("ride_distance", "double"),
    ("driver_rating", "double"), ("customer_rating", "double"), ("payment_method", "string"),
]
CLEAN_NAMES = [n for n, _ in CLEAN_COLUMNS]
CLEAN_TEXT_COLUMNS = [n for n, t in CLEAN_COLUMNS if t == "string"]

# Raw text column -> cleaned numeric column.
DOUBLE_COLUMNS = {
    "avg_vtat": "avg_vtat", "avg_ctat": "avg_ctat", "booking_value": "booking_value",
    "ride_distance": "ride_distance", "driver_ratings": "driver_rating",
    "customer_rating": "customer_rating",
}
FLAG_COLUMNS = {
    "cancelled_rides_by_customer": "cancelled_by_customer",
    "cancelled_rides_by_driver": "cancelled_by_driver",
    "incomplete_rides": "incomplete",
}
TEXT_COLUMNS = {
    "booking_status": "booking_status", "vehicle_type": "vehicle_type",
    "pickup_location": "pickup_location", "drop_location": "drop_location",
    "reason_for_cancelling_by_customer": "customer_cancel_reason",
    "driver_cancellation_reason": "driver_cancel_reason",
    "incomplete_rides_reason": "incomplete_reason", "payment_method": "payment_method",
}

NUMERIC_MEASURES = ["avg_vtat", "avg_ctat", "booking_value", "ride_distance",
                    "driver_rating", "customer_rating"]

# Booking statuses the export may carry.
COMPLETED = "Completed"
CANCELLED_BY_DRIVER = "Cancelled by Driver"
CANCELLED_BY_CUSTOMER = "Cancelled by Customer"
NO_DRIVER_FOUND = "No Driver Found"
INCOMPLETE = "Incomplete"
STATUSES = [COMPLETED, CANCELLED_BY_DRIVER, CANCELLED_BY_CUSTOMER, NO_DRIVER_FOUND, INCOMPLETE]
NON_REVENUE_STATUSES = [CANCELLED_BY_DRIVER, CANCELLED_BY_CUSTOMER, NO_DRIVER_FOUND]

VEHICLE_TYPES = ["Auto", "Mini", "Sedan", "Bike", "Premier Sedan", "eBike", "XL"]
PAYMENT_METHODS = ["UPI", "Cash", "Wallet", "Credit Card", "Debit Card"]

# Time slots of the day: (label, first hour, last hour), in day order.
TIME_SLOTS = [
    ("Early Morning", 0, 5), ("Morning", 6, 10), ("Afternoon", 11, 14),
    ("Evening", 15, 19), ("Night", 20, 22), ("Late Night", 23, 23),
]
SLOT_NAMES = [s for s, _, _ in TIME_SLOTS]

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

ZONE_UNKNOWN = "Unknown"

# Cleaned columns a completion model may never use: they describe the
# outcome (fare, ratings, payment, reasons, status) or identify rows, or
# summarise a customer's whole history including later bookings.
OUTCOME_COLUMNS = [
    "booking_value", "ride_distance", "driver_rating", "customer_rating", "payment_method",
    "customer_cancel_reason", "driver_cancel_reason", "incomplete_reason",
    "cancelled_by_customer", "cancelled_by_driver", "incomplete", "booking_status",
    "is_completed", "is_cancelled", "cancellation_party", "fare_per_km",
    "booking_id", "customer_id",
    "eda_customer_total_rides", "eda_customer_completed_rides",
    "eda_customer_ocv", "eda_customer_avg_fare",
]
