"""Validate a table of replay requests and run the valid ones as a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.exports.replay import summarize_exports, build_replay_windows
from airledger.exports.sessions import build_window_payloads
from airledger.functions.text import full_match
from airledger.functions.zones import is_zone_name
from airledger.operators.calendar import add_day_bounds, join_overlapping_sessions
from airledger.operators.naming import ExportArea
from airledger.operators.payloads import Payloads
from airledger.operators.windows import TimeWindows
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_session_documents
from airledger.sinks.tables import publish
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize, short_lived_checkpoints


def validate_requests(requests: DataFrame) -> DataFrame:
    """Set each request's ``status`` to ``bad_zone``, ``bad_date`` or ``done``, and add day bounds to valid ones.

    A null time zone defaults to UTC. ``day_end`` is capped at ``requested_at``.
    """
    zone = F.coalesce("time_zone", F.lit("UTC"))
    day = F.when(
        full_match("day_text", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.col("day_text").try_cast("date"),
    )
    status = (
        F.when(~is_zone_name(zone), "bad_zone")
        .when(day.isNull(), "bad_date")
        .otherwise("done")
    )
    is_valid = F.col("status") == "done"
    validated = requests.withColumn("status", status).withColumns(
        {"local_day": F.when(is_valid, day), "time_zone": F.when(is_valid, zone)}
    )
    with_bounds = add_day_bounds(validated, F.col("requested_at"))
    return with_bounds.select(
        "request_id", "status", "time_zone", "day_start", "day_end"
    )


@short_lived_checkpoints()
def run_requests(
    source: RecordingSource, requests: DataFrame, settings: ExportSettings
) -> DataFrame:
    """Replay valid requests in one batch, each into its own folder, and write a report covering all requests.

    Requests often share session windows, so each distinct window is aggregated and rendered only once.
    """
    validated = materialize(validate_requests(requests))
    is_valid = F.col("status") == "done"
    matched_sessions = join_overlapping_sessions(
        source.sessions(), validated.filter(is_valid)
    )
    windows = build_replay_windows(matched_sessions, "request_id", settings.prefix)
    window_keys = ["window_start", "window_end"]
    distinct_windows = TimeWindows(
        windows.rows.select(*window_keys, "as_of").distinct(), window_keys
    )
    shared_payloads = build_window_payloads(source, distinct_windows).materialized()
    headers = windows.rows.join(shared_payloads.headers.drop("as_of"), window_keys)
    payloads = Payloads(
        headers, shared_payloads.entries, window_keys, is_materialized=True
    )
    write_session_documents(
        payloads, settings, ExportArea.REQUESTS, folders=windows.keys
    )
    summary = summarize_exports(payloads, "request_id")
    metric_cols = [
        F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
        for name in summary.columns[1:]
    ]
    request_cols = ["request_id", "status", "day_start", "day_end"]
    report = validated.join(summary, "request_id", "left").select(
        *request_cols, *metric_cols
    )
    return publish(report, settings.table_folder("request_report"))
