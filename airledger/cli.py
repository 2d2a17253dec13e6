"""Export aircraft.json documents: replay the day given by --date, or without a date run live."""

import argparse
import logging
import os
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from airledger.exports.audit import audit_exports
from airledger.exports.backfill import backfill
from airledger.exports.replay import replay_day
from airledger.exports.requests import run_requests
from airledger.functions.zones import zone_names
from airledger.ingest.stores import Warehouse
from airledger.schemas import REPLAY_REQUESTS
from airledger.settings import (
    DEFAULT_LATEST_NAME,
    DEFAULT_MAX_AGE_SECONDS,
    DEFAULT_PREFIX,
    DEFAULT_REFRESH_SECONDS,
    ExportSettings,
)
from airledger.sinks.delivery import DEFAULT_CONNECTIONS, DeliveryWorker, Deliveries
from airledger.sinks.tables import publish
from airledger.sinks.transports import HealthCheck, HttpUpload, DocumentSender
from airledger.sources.database import Database
from airledger.sources.tables import (
    RecordingSource,
    ParquetFolderSource,
    conform_to_schema,
)
from airledger.streaming.live import LiveExport
from airledger.streaming.polls import read_clock_poll_stream
from airledger.streaming.supervision import DEFAULT_MAX_ERRORS, run_live_export

logger = logging.getLogger(__name__)

PASSWORD_VARIABLE = "AIRLEDGER_DB_PASSWORD"
API_KEY_VARIABLE = "AIRLEDGER_API_KEY"

# Live mode runs the same query plans on every poll, so keep their generated code cached.
SESSION_OPTIONS = {"spark.sql.codegen.cache.maxEntries": "1000"}


def _parse_date(text: str) -> date:
    try:
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r}: {error}") from error
    raise argparse.ArgumentTypeError(f"{text!r} is not of the form YYYY-MM-DD")


def _parse_timezone(text: str) -> str:
    if text not in zone_names():
        raise argparse.ArgumentTypeError(f"{text!r} is not an IANA time zone")
    return text


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Secrets come from environment variables to keep them out of process lists."""
    epilog = "An argument @FILE stands for the options in that file, one --option=value on each line."
    parser = argparse.ArgumentParser(
        prog="airledger", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", metavar="FOLDER", help="read a folder of Parquet tables"
    )
    source.add_argument(
        "--warehouse", metavar="FOLDER", help="read the day-split stores"
    )
    source.add_argument(
        "--jdbc-url",
        help=f"read a SQL database; the password is taken from ${PASSWORD_VARIABLE}",
    )
    source.add_argument(
        "--audit",
        action="store_true",
        help="export nothing; check the documents in --output",
    )
    parser.add_argument("--jdbc-user", help="the database user")
    parser.add_argument(
        "--jdbc-table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "RELATION"),
        help="read a table from another name, a view or an aliased subquery",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where the documents go"
    )
    parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the start of session file names"
    )
    parser.add_argument(
        "--zone",
        type=_parse_timezone,
        default="UTC",
        help="the IANA zone of days and file names",
    )

    replay = parser.add_argument_group("replay")
    replay.add_argument(
        "--date", type=_parse_date, help="the local day to replay, as YYYY-MM-DD"
    )
    replay.add_argument(
        "--until", type=_parse_date, help="backfill every day from --date to this one"
    )
    replay.add_argument(
        "--requests",
        metavar="PATH",
        help="replay the days named by a Parquet table of requests",
    )

    live = parser.add_argument_group("live mode")
    live.add_argument(
        "--refresh",
        type=float,
        default=DEFAULT_REFRESH_SECONDS,
        help="seconds between polls",
    )
    live.add_argument(
        "--max-age",
        type=int,
        default=DEFAULT_MAX_AGE_SECONDS,
        help="seconds an aircraft stays in view",
    )
    live.add_argument(
        "--latest-name",
        default=DEFAULT_LATEST_NAME,
        help="the latest file's name; empty for none",
    )
    live.add_argument(
        "--max-errors",
        type=_parse_positive_int,
        default=DEFAULT_MAX_ERRORS,
        help="stop at this many in a row",
    )
    live.add_argument(
        "--once",
        action="store_true",
        help="poll once and exit, for use under a scheduler",
    )

    delivery = parser.add_argument_group("delivery")
    delivery.add_argument(
        "--upload-url",
        help=f"post finished documents here, with the key from ${API_KEY_VARIABLE}",
    )
    delivery.add_argument(
        "--connections",
        type=_parse_positive_int,
        default=DEFAULT_CONNECTIONS,
        help="uploads at a time",
    )
    delivery.add_argument(
        "--health-url",
        help="report deliveries here or, without uploads, each finalization",
    )

    arguments = parser.parse_args(argv)
    if arguments.until and not (arguments.date and arguments.date <= arguments.until):
        parser.error("--until needs a --date that is not after it")
    if arguments.date and arguments.requests:
        parser.error("give either --date or --requests")
    if arguments.upload_url and not os.environ.get(API_KEY_VARIABLE):
        parser.error(f"--upload-url needs ${API_KEY_VARIABLE}")
    return arguments


def _source(spark: SparkSession, arguments: argparse.Namespace) -> RecordingSource:
    if arguments.tables:
        return ParquetFolderSource(spark, arguments.tables)
    if arguments.warehouse:
        return Warehouse(spark, arguments.warehouse)
    credentials = {
        "user": arguments.jdbc_user,
        "password": os.environ.get(PASSWORD_VARIABLE),
    }
    options = {name: value for name, value in credentials.items() if value}
    return Database(
        spark, arguments.jdbc_url, options, relations=dict(arguments.jdbc_table)
    )


def _make_uploader(
    spark: SparkSession, settings: ExportSettings, arguments: argparse.Namespace
) -> Callable[[], bool]:
    """Build a callable that uploads pending documents and returns True if none remain."""
    if not arguments.upload_url:
        return lambda: True
    health_check = HealthCheck(arguments.health_url) if arguments.health_url else None
    deliveries = Deliveries(
        spark,
        settings.table_folder("deliveries"),
        DocumentSender(
            HttpUpload(arguments.upload_url, os.environ[API_KEY_VARIABLE]),
            expects_json=True,
        ),
        arguments.connections,
        health_check=health_check,
        on_outcome=health_check,
    )
    return DeliveryWorker(deliveries, settings).deliver_if_due


def _build_live_export(
    source: RecordingSource, settings: ExportSettings, arguments: argparse.Namespace
) -> LiveExport:
    """Build the live export. When uploads are enabled, success is reported only after delivery."""
    reports_health = arguments.health_url and not arguments.upload_url
    return LiveExport(
        source,
        settings,
        partial(HealthCheck(arguments.health_url), True) if reports_health else None,
    )


def _run_audit(spark: SparkSession, settings: ExportSettings) -> bool:
    """Write an audit finding for each queued document and return True if all are intact."""
    folder = settings.table_folder("audit")
    finding_counts = dict(
        publish(audit_exports(spark, settings), folder)
        .groupBy("finding")
        .count()
        .collect()
    )
    summary = ", ".join(
        f"{count} {finding}" for finding, count in sorted(finding_counts.items())
    )
    logger.info(
        "Audit: %s; the findings are in %s", summary or "no document is queued", folder
    )
    return finding_counts.keys() <= {"intact"}


def _start_session() -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("airledger")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    # Suppress the unpartitioned window warning on every poll: the cross-day window has only one row per day.
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.execution.window", log4j.Level.ERROR
    )
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected mode. Return exit status 1 if a document is undelivered or fails the audit."""
    arguments = parse_arguments(argv)
    spark = _start_session()
    settings = ExportSettings(
        arguments.output,
        arguments.prefix,
        arguments.zone,
        arguments.max_age,
        arguments.latest_name or None,
    )
    if arguments.audit:
        return 0 if _run_audit(spark, settings) else 1
    source = _source(spark, arguments)
    upload_pending = _make_uploader(spark, settings, arguments)
    now = datetime.now(timezone.utc)
    if arguments.until:
        backfill(source, settings, arguments.date, arguments.until, now)
    elif arguments.date:
        replay_day(source, settings, arguments.date, now)
    elif arguments.requests:
        run_requests(
            source,
            conform_to_schema(spark.read.parquet(arguments.requests), REPLAY_REQUESTS),
            settings,
        )
    elif arguments.once:
        _build_live_export(source, settings, arguments).catch_up(
            read_clock_poll_stream(spark)
        )
    else:
        with suppress(KeyboardInterrupt):
            run_live_export(
                _build_live_export(source, settings, arguments),
                arguments.refresh,
                arguments.max_errors,
                upload_pending,
            )
    return 0 if upload_pending() else 1
