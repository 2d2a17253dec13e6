"""Session exports that exclude aircraft suspected of being spoofed or garbled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.exports.sessions import session_payloads
from airledger.functions.times import DAY, time_slot
from airledger.operators.payloads import Payloads
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_session_documents
from airledger.sinks.tables import publish
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize


def export_screened_sessions(
    source: RecordingSource, settings: ExportSettings, suspects: DataFrame
) -> DataFrame:
    """Write and enqueue every ended session's document, excluding entries from suspect visits.

    Excluded entries are quarantined for review in the ``held_back`` table, each with its ``reason``.

    Args:
        suspects: Non-overlapping visits with columns ``hex``, ``first_seen``, ``last_seen`` and ``reason``.

    Returns:
        The receipts, each with its count of quarantined entries in ``held_back``.
    """
    payloads = session_payloads(source, settings)
    suspects_by_day = suspects.select(
        F.col("hex").alias("suspect"),
        F.explode(
            F.sequence(time_slot("first_seen", DAY), time_slot("last_seen", DAY))
        ).alias("day_no"),
        "first_seen",
        "last_seen",
        "reason",
    )
    join_condition = (
        (F.col("hex") == F.col("suspect"))
        & (time_slot("captured_at", DAY) == F.col("day_no"))
        & F.col("captured_at").between(F.col("first_seen"), F.col("last_seen"))
    )
    entries = payloads.entries
    screened = materialize(entries.join(suspects_by_day, join_condition, "left"))
    is_valid = F.col("suspect").isNull()
    quarantined = screened.filter(~is_valid).select(*entries.columns, "reason")
    quarantine_table = publish(quarantined, settings.table_folder("held_back"))
    receipts = write_session_documents(
        Payloads(payloads.headers, screened.filter(is_valid), payloads.keys), settings
    )
    quarantine_counts = quarantine_table.groupBy(*payloads.keys).agg(
        F.count("*").alias("held_back")
    )
    return receipts.join(quarantine_counts, payloads.keys, "left").fillna(
        0, ["held_back"]
    )
