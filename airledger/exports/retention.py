"""Retention planning for exported files. Deletion is left to the operator."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import timestamp_literal
from airledger.operators.joins import HotKeys
from airledger.sources.archive import document_kind, file_name
from airledger.workspace import materialize

# Temp files older than this are considered orphaned rather than part of an in-progress write.
TEMP_FILE_TTL = timedelta(days=1)


def plan_retention(files: DataFrame, as_of: datetime, keep_days: int) -> DataFrame:
    """Return each file's size in ``bytes`` and a ``verdict``: ``keep``, or the reason it can be deleted.

    A ``leftover`` is a temp file from an incomplete write. A session or replay document is ``expired``
    after ``keep_days``. Before that, it is a ``copy`` if it duplicates the newer file given in ``same_as``.
    The live export's latest file and all other files are always kept.
    """
    modified_at = F.col("modified_at")
    is_finalized = F.col("kind").isin("session", "replay")
    file_metadata = materialize(
        files.withColumn("kind", document_kind()).select(
            "path",
            "kind",
            modified_at,
            F.zeroifnull(F.octet_length("body")).cast("long").alias("bytes"),
            F.sha2(F.coalesce("body", F.lit("")), 256).alias("sha256"),
        )
    )
    latest_by_hash = (
        file_metadata.filter(is_finalized & (F.col("bytes") > 0))
        .groupBy("sha256")
        .agg(F.max_by("path", F.struct(modified_at, "path")).alias("newest_path"))
    )
    is_temp_file = file_name().endswith(".tmp") | file_name().startswith(".draft-")
    verdict = (
        F.when(
            is_temp_file & (modified_at < timestamp_literal(as_of - TEMP_FILE_TTL)),
            "leftover",
        )
        .when(
            is_finalized
            & (modified_at < timestamp_literal(as_of - timedelta(days=keep_days))),
            "expired",
        )
        .when(is_finalized & (F.col("newest_path") != F.col("path")), "copy")
        .otherwise("keep")
    )
    duplicate_of = F.when(verdict == "copy", F.col("newest_path"))
    joined = HotKeys.of(file_metadata, ["sha256"]).join(
        file_metadata, latest_by_hash, ["sha256"], "left", spread_by="path"
    )
    return joined.select(
        "path", "kind", "bytes", verdict.alias("verdict"), duplicate_of.alias("same_as")
    )
