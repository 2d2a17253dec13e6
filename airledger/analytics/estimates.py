"""Approximate aggregations using mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.analytics.tracks import find_aircraft_bursts
from airledger.functions.times import micros_between, utc_day
from airledger.operators.observations import filter_sightings
from airledger.operators.sequences import with_previous_row
from airledger.operators.sessions import build_session_windows
from airledger.operators.spells import VISIT_GAP
from airledger.sinks.tables import VersionedTable, upsert_by

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def _aircraft_sketch() -> Column:
    return F.hll_sketch_agg("hex", _HLL_BITS)


def aircraft_per_session(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's exact sighting count and approximate distinct aircraft count."""
    return (
        build_session_windows(sessions)
        .assign(filter_sightings(snapshots), "captured_at")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.hll_sketch_estimate(_aircraft_sketch()).alias("aircraft_estimate"),
        )
    )


class DailyAircraftSketches:
    """Stores a HyperLogLog sketch of each UTC day's aircraft (a few kilobytes) for rollups over longer periods."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "utc_day date, snapshots long, sketch binary"
        self._table = VersionedTable(spark, folder, schema, merge=upsert_by("utc_day"))

    def summarize(self, snapshots: DataFrame) -> None:
        """Upsert one summary per UTC day. ``snapshots`` must hold complete days, as existing summaries are replaced."""
        by_day = filter_sightings(snapshots).groupBy(
            utc_day("captured_at").alias("utc_day")
        )
        self._table.append(
            by_day.agg(
                F.count("*").alias("snapshots"), _aircraft_sketch().alias("sketch")
            )
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct aircraft per day, per trailing week and to date, using only the stored sketches."""

        def estimate_distinct_since(start_offset_days: int) -> Column:
            window = Window.orderBy(F.unix_date("utc_day")).rangeBetween(
                start_offset_days, 0
            )
            return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

        return self._table.read().select(
            "utc_day",
            "snapshots",
            F.hll_sketch_estimate("sketch").alias("day_estimate"),
            estimate_distinct_since(-6).alias("week_estimate"),
            estimate_distinct_since(Window.unboundedPreceding).alias("total_estimate"),
        )


def update_intervals(snapshots: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Estimate percentiles of the time between an aircraft's reports within a visit, per UTC day."""
    report_times = filter_sightings(snapshots).select("hex", "captured_at").distinct()
    percents = (50, 90, 99)
    percentiles = F.percentile_approx(
        "interval", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    estimates = [
        F.col("percentiles")[index].alias(f"p{percent}_micros")
        for index, percent in enumerate(percents)
    ]
    return (
        with_previous_row(
            report_times,
            keys=["hex"],
            order=["captured_at"],
            bursts=find_aircraft_bursts(snapshots),
        )
        .withColumn("interval", micros_between("previous.captured_at", "captured_at"))
        .filter(F.col("interval") <= max_gap)
        .groupBy(utc_day("captured_at").alias("utc_day"))
        .agg(F.count("*").alias("intervals"), percentiles.alias("percentiles"))
        .select("utc_day", "intervals", *estimates)
    )


def find_frequent_addresses(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every address with at least ``share`` of a UTC day's messages, and none with less than half that share.

    A frequent-items sketch with ``40 / share`` counters has an error below a tenth of the share,
    so a threshold of ``0.75 * share`` is guaranteed to separate the two groups.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("hex"), F.lit(round(2 / share)), F.lit(round(40 / share))
    )
    return (
        filter_sightings(messages, "received_at")
        .groupBy(utc_day("received_at").alias("utc_day"))
        .agg(F.count("*").alias("day_messages"), top_k.alias("frequent"))
        .select(
            "utc_day",
            "day_messages",
            F.inline("frequent").alias("hex", "messages_estimate"),
        )
        .filter(F.col("messages_estimate") >= F.col("day_messages") * (0.75 * share))
        .select("utc_day", "hex", "day_messages", "messages_estimate")
    )
