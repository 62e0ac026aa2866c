"""tripsight: ride-booking analytics on Spark.

Raw booking exports are cleaned into typed rows, enriched into a feature
store and answered with descriptive, diagnostic, predictive and
prescriptive jobs, all expressed as Spark DataFrame plans.
"""

__version__ = "0.1.0"
