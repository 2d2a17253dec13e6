"""Deduplication of stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.schemas import SNAPSHOTS
from airledger.sinks.tables import publish


def deduplicate_snapshots(snapshots: DataFrame, folder: str) -> DataFrame:
    """Deduplicate snapshots on all columns except ``snapshot_id`` and ``stored_at``, and write the result.

    The highest ID is kept because it is the tie-breaker, so replay results are unchanged. Duplicates are
    partially aggregated within each task first, and summarized in ``copies`` and ``first_stored_at``.
    """
    dedup_keys = [
        name
        for name in SNAPSHOTS.schema.names
        if name not in ("snapshot_id", "stored_at")
    ]
    deduplicated = snapshots.groupBy(*dedup_keys).agg(
        F.max("snapshot_id").alias("snapshot_id"),
        F.max_by("stored_at", "snapshot_id").alias("stored_at"),
        F.count("*").alias("copies"),
        F.min("stored_at").alias("first_stored_at"),
    )
    return publish(
        deduplicated.select(*SNAPSHOTS.schema.names, "copies", "first_stored_at"),
        folder,
    )
