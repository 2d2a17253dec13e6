"""Approximate queries that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import estimates
from airledger.plans.defaults import resolve_output_folder
from airledger.sources.tables import ParquetFolderSource


def approx_aircraft_per_session(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct aircraft count of each session, to size its export."""
    source = ParquetFolderSource(spark, tables)
    return estimates.aircraft_per_session(source.snapshots(), source.sessions())


def approx_weekly_aircraft(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, trailing-week and total distinct aircraft counts."""
    sketches = estimates.DailyAircraftSketches(
        spark, resolve_output_folder(spark, output)
    )
    sketches.summarize(ParquetFolderSource(spark, tables).snapshots())
    return sketches.estimates()


def approx_update_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the intervals between an aircraft's snapshots, to help choose the rolling view's maximum age."""
    return estimates.update_intervals(ParquetFolderSource(spark, tables).snapshots())


def approx_busiest_addresses(
    spark: SparkSession, tables: str, *, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter addresses in each day's messages, such as fixed test transponders."""
    return estimates.find_frequent_addresses(
        ParquetFolderSource(spark, tables).messages(), share
    )
