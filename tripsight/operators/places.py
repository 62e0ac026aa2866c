"""Match misspelt place names to known places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.operators.lookup import unique_lookup


def _plain(name: str) -> Column:
    """A name without outer and repeated spaces, with A-Z as a-z."""
    return F.translate(F.btrim(F.regexp_replace(name, " +", " "), F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digits(name: str) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def suggest_place_zones(unmapped: DataFrame, zones: DataFrame) -> DataFrame:
    """For every place name without a zone the most similar known place and its zone, or nulls if none is similar.

    Names may differ in a quarter of the longer one's characters, but not in their digits: neighbouring sectors have
    similar names. So names only meet places with the same digits. Ties go to the smaller name.
    """
    known = unique_lookup(zones, "location", "zone").select(F.col("location").alias("place"), "zone", _plain("location").alias("known"))
    asked = unmapped.select("location", (F.col("pickup_rows") + F.col("drop_rows")).alias("booking_rows"), _plain("location").alias("name"))
    distance = F.levenshtein("name", "known")
    near = (asked.join(known, _digits("name") == _digits("known")).withColumn("distance", distance)
                 .where(F.col("distance") * 4 <= F.greatest(F.length("name"), F.length("known")))
                 .groupBy("location").agg(F.min(F.struct("distance", "place", "zone")).alias("best")))
    return asked.join(near, "location", "left").select(
        "location", "booking_rows", F.col("best.place").alias("suggested_location"), F.col("best.zone").alias("suggested_zone"),
        F.col("best.distance").alias("distance"))
