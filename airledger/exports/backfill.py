"""Resumable backfill of a date range, with a manifest of the exported documents."""

import logging
import uuid
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.exports.replay import Replay, replay_days
from airledger.operators.calendar import build_local_days
from airledger.operators.observations import recency_key
from airledger.settings import ExportSettings
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.sources.tables import RecordingSource
from airledger.workspace import short_lived_checkpoints

logger = logging.getLogger(__name__)

# The manifest has one row per document, plus a marker row with a null session_id for each completed day.
_MANIFEST_SCHEMA = (
    "local_day date, session_id long, file_name string, window_start timestamp, window_end timestamp, "
    "messages long, aircraft long, distinct_hexes long, first_hex string, path string, sha256 string, run string"
)


def backfill(
    source: RecordingSource,
    settings: ExportSettings,
    first_day: date,
    last_day: date,
    as_of: datetime,
    days_per_step: int = 7,
) -> DataFrame:
    """Replay ``first_day`` through ``last_day`` inclusive and return the manifest of their documents.

    Days are replayed in batches and committed to the manifest after their documents are written. If
    the previous run over this range was interrupted, it is resumed and its completed days are skipped.
    Otherwise all documents in the range are rewritten. Days outside the range are never modified.
    """
    folder = settings.table_folder(f"replay_manifest/{settings.zone}")
    manifest = VersionedTable(
        source.spark, folder, _MANIFEST_SCHEMA, merge=upsert_by("local_day")
    )
    run_id, pending_days = _run_and_pending_days(manifest, first_day, last_day)
    for batch in batched(pending_days, days_per_step):
        days = build_local_days(
            source.spark, batch[0], batch[-1], [settings.zone]
        ).filter(F.col("local_day").isin(*batch))
        with short_lived_checkpoints():
            documents = _manifest_rows(replay_days(source, settings, batch, as_of))
            updates = documents.unionByName(
                days.select("local_day"), allowMissingColumns=True
            )
            # Commit the final batch under the run ID to mark the run as complete.
            manifest.append(
                updates.withColumn("run", F.lit(run_id)),
                run_id if pending_days[-1] in batch else None,
            )
        logger.info("The backfill has finished the days up to %s", batch[-1])
    return manifest.read().filter(
        F.col("local_day").between(first_day, last_day)
        & F.col("session_id").isNotNull()
    )


def _run_and_pending_days(
    manifest: VersionedTable, first_day: date, last_day: date
) -> tuple[str, list[date]]:
    """Return a run ID and its pending days, reusing the ID of an interrupted run over this range if there is one."""
    day_markers = manifest.read().filter(
        F.col("local_day").between(first_day, last_day) & F.col("session_id").isNull()
    )
    run_id_by_day = dict(day_markers.select("local_day", "run").collect())
    run_id = run_id_by_day.get(first_day, "")
    if not run_id.startswith(f"{first_day}_{last_day}_") or manifest.has(run_id):
        run_id = f"{first_day}_{last_day}_{uuid.uuid4().hex}"
    days = (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    )
    return run_id, [day for day in days if run_id_by_day.get(day) != run_id]


def _manifest_rows(replay: Replay) -> DataFrame:
    keys = replay.payloads.keys
    entry_stats = (
        replay.payloads.entries.groupBy(*keys, "hex")
        .agg(F.max(recency_key()).alias("newest"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("distinct_hexes"),
            F.max_by("hex", "newest").alias("first_hex"),
        )
    )
    return replay.receipts.join(entry_stats, keys)
