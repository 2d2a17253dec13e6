"""Contribution metrics for each receiving station in an archive of exported documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.workspace import materialize


def station_contributions(entries: DataFrame) -> DataFrame:
    """Summarize archived ``entries`` per station, identified by the parent folder in each document's path.

    Besides entry and aircraft totals, count the aircraft the station reported a position for, those
    it saw first (ties go to the lowest station name), and those that no other station saw.
    """
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    station_aircraft = materialize(
        entries.groupBy(
            F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1).alias("station"), "hex"
        ).agg(
            F.count("*").alias("entries"),
            F.bool_or(has_position).alias("is_located"),
            F.min("observed_epoch").alias("first_epoch"),
        )
    )
    first_seen_sort_key = F.when(
        F.col("first_epoch").isNotNull(), F.struct("first_epoch", "station")
    )
    attributions = station_aircraft.groupBy("hex").agg(
        F.min_by("station", first_seen_sort_key).alias("first_seen_by"),
        F.when(F.count("*") == 1, F.min("station")).alias("only_seen_by"),
    )
    totals = station_aircraft.groupBy("station").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("aircraft"),
        F.count_if("is_located").alias("located_aircraft"),
    )
    for station_col, count_col in (
        ("first_seen_by", "first_seen_aircraft"),
        ("only_seen_by", "exclusive_aircraft"),
    ):
        counts = attributions.groupBy(F.col(station_col).alias("station")).agg(
            F.count("*").alias(count_col)
        )
        totals = totals.join(counts, "station", "left").fillna(0, [count_col])
    return totals
