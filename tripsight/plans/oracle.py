"""DuckDB SQL stating what report queries return, keyed by query name.

Each statement reads views named ``ride_bookings`` and ``location_zones``
(the raw tables) and is written independently of the DataFrame code, so
comparing the two checks both cleaning and the report.
"""

from __future__ import annotations
from tripsight.plans import diagnostic as DI
from tripsight.plans import operations as OP


def all_sql() -> dict[str, str]:
    return {
        "cancel_rate_by_dimension": DI.CANCEL_RATE_BY_DIMENSION_SQL,
        "no_driver_rate_by_dimension": DI.NO_DRIVER_RATE_BY_DIMENSION_SQL,
        "incomplete_rate_by_dimension": DI.INCOMPLETE_RATE_BY_DIMENSION_SQL,
        "wait_times_by_dimension": DI.WAIT_TIMES_BY_DIMENSION_SQL,
        "low_rated_rides": DI.LOW_RATED_RIDES_SQL,
        "metric_correlations": DI.METRIC_CORRELATIONS_SQL,
        "fare_per_km_by_vehicle": DI.FARE_PER_KM_BY_VEHICLE_SQL,
        "vehicle_diagnostics": DI.VEHICLE_DIAGNOSTICS_SQL,
        "cancel_rate_by_pickup_zone": DI.CANCEL_RATE_BY_PICKUP_ZONE_SQL,
        "wait_times_by_pickup_zone": DI.WAIT_TIMES_BY_PICKUP_ZONE_SQL,
        "cancellation_reasons": DI.CANCELLATION_REASONS_SQL,
        "fare_box_stats": DI.FARE_BOX_STATS_SQL,
        "failure_landscape": OP.FAILURE_LANDSCAPE_SQL,
        "cancel_wait_gap": OP.CANCEL_WAIT_GAP_SQL,
        "monthly_cancel_rates": OP.MONTHLY_CANCEL_RATES_SQL,
        "cancel_rate_by_party_and_vehicle": OP.CANCEL_RATE_BY_PARTY_AND_VEHICLE_SQL,
        "cancel_rate_by_slot_and_weekend": OP.CANCEL_RATE_BY_SLOT_AND_WEEKEND_SQL,
        "hourly_stats": OP.HOURLY_STATS_SQL,
        "weekday_stats": OP.WEEKDAY_STATS_SQL,
        "monthly_stats": OP.MONTHLY_STATS_SQL,
        "slot_stats": OP.SLOT_STATS_SQL,
        "weekend_vs_weekday": OP.WEEKEND_VS_WEEKDAY_SQL,
        "hour_weekday_heatmap": OP.HOUR_WEEKDAY_HEATMAP_SQL,
        "gap_index_hour_weekday": OP.GAP_INDEX_HOUR_WEEKDAY_SQL,
        "vehicle_supply_demand": OP.VEHICLE_SUPPLY_DEMAND_SQL,
        "fare_by_slot": OP.FARE_BY_SLOT_SQL,
        "vehicle_service_quality": OP.VEHICLE_SERVICE_QUALITY_SQL,
        "fare_distribution_by_slot": OP.FARE_DISTRIBUTION_BY_SLOT_SQL,
        "zone_volume": OP.ZONE_VOLUME_SQL,
        "location_performance": OP.LOCATION_PERFORMANCE_SQL,
        "zone_flow": OP.ZONE_FLOW_SQL,
    }
