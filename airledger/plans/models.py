"""Queries that train models on the recorded data and run inference."""

from datetime import datetime, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from airledger.exports.screening import export_screened_sessions
from airledger.models.aircraft_types import train_and_predict_types
from airledger.models.anomalies import score_visits
from airledger.models.flight_states import cluster_flight_states
from airledger.models.message_volume import forecast_messages
from airledger.models.routes import discover_routes
from airledger.plans.defaults import (
    PREDICT_FROM,
    RECORDING_START,
    ExportOptions,
    build_export_settings,
    resolve_output_folder,
)
from airledger.sinks.tables import publish
from airledger.sources.tables import ParquetFolderSource


def aircraft_type_prediction(
    spark: SparkSession,
    tables: str,
    *,
    predict_from: datetime = PREDICT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Train and save an aircraft type classifier, then predict a type per aircraft and day from ``predict_from``."""
    return train_and_predict_types(
        ParquetFolderSource(spark, tables).snapshots(),
        predict_from.date(),
        resolve_output_folder(spark, output),
    )


def flight_state_clusters(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save six flight state clusters, then assign each plausible snapshot to the nearest one."""
    return cluster_flight_states(
        ParquetFolderSource(spark, tables).snapshots(),
        resolve_output_folder(spark, output),
    )


def message_forecast(
    spark: SparkSession,
    tables: str,
    *,
    learn_from: datetime = RECORDING_START,
    predict_from: datetime = PREDICT_FROM,
    hours: int = 72,
) -> DataFrame:
    """Return the actual and forecast message counts for each hour after the training period."""
    source = ParquetFolderSource(spark, tables)
    forecast_end = predict_from + timedelta(hours=hours)
    return forecast_messages(
        source.messages(), source.sessions(), learn_from, predict_from, forecast_end
    )


def track_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each visit's anomaly score, the main reason for it and whether to exclude the visit from exports."""
    return score_visits(ParquetFolderSource(spark, tables).snapshots())


def screened_session_export(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Write each ended session's document without anomalous visits and count the excluded entries."""
    source = ParquetFolderSource(spark, tables)
    anomalous_visits_df = score_visits(source.snapshots()).filter("hold_back")
    write_results_df = export_screened_sessions(
        source, build_export_settings(spark, output, **options), anomalous_visits_df
    )
    return write_results_df.select(
        "session_id", "path", "messages", "aircraft", "held_back"
    )


def route_discovery(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Find recurring approach, departure and level routes, with their traffic volume and typical path.

    The visit-to-route mapping is written to the ``route_members`` table.
    """
    result = discover_routes(ParquetFolderSource(spark, tables).snapshots())
    publish(result.members, f"{resolve_output_folder(spark, output)}/route_members")
    return result.routes
