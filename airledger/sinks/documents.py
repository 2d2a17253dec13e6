"""Write payloads as JSON files and enqueue finalized documents for delivery."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from airledger.operators.naming import ExportArea, document_path
from airledger.operators.ordering import POSITION_COLUMN
from airledger.operators.payloads import (
    Payloads,
    entry_json,
    header_json,
    build_rolling_payload,
)
from airledger.settings import ExportSettings
from airledger.sinks.files import SEGMENT_TYPE, join_pieces, spool_entries
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.workspace import materialize, qualify_path, scratch_folder


def write_documents(
    payloads: Payloads, folder: str, *paths: Column, skip_empty: bool = False
) -> DataFrame:
    """Write each payload under ``folder``, to each of the ``paths`` that is non-null for its header.

    Entries are sorted and serialized in equally sized range partitions, regardless of the document count,
    and each task spools its output to shared storage. The single task that assembles a file then only has
    to copy bytes. Files are replaced atomically, and a retry writes identical bytes.
    If ``skip_empty`` is true, payloads with no aircraft are not written.

    Returns:
        One receipt row per file, with the header columns, ``path``, ``aircraft`` and ``sha256``.
    """
    spark = payloads.headers.sparkSession
    files = payloads.headers.select(
        *payloads.keys,
        F.struct(*payloads.headers.columns).alias("header"),
        header_json().alias("opening"),
        F.explode(F.array_compact(F.array(*paths))).alias("path"),
    )
    schema = (
        StructType([files.schema["header"]])
        .add("path", "string")
        .add("aircraft", "long")
        .add("sha256", "string")
    )
    with scratch_folder(spark, "document-pieces") as spool_folder:
        segments = _spool_segments(payloads, spool_folder).hint("merge")
        receipts = materialize(
            files.join(segments, payloads.keys, "inner" if skip_empty else "left")
            .select("path", POSITION_COLUMN, "header", "opening", "piece")
            # These rows are small but expensive to process, so Spark must not coalesce their partitions.
            .repartition(spark.sparkContext.defaultParallelism, "path")
            .sortWithinPartitions("path", POSITION_COLUMN)
            .mapInArrow(
                partial(join_pieces, spool_folder, qualify_path(spark, folder)), schema
            )
        )
    return receipts.select("header.*", "path", "aircraft", "sha256")


def _spool_segments(payloads: Payloads, spool_folder: str) -> DataFrame:
    """Spool serialized entries and return each segment's payload keys, first position and spool location."""
    serialized_df = payloads.sorted_entries().select(
        *payloads.keys, POSITION_COLUMN, entry_json().cast("binary").alias("text")
    )
    schema = StructType(serialized_df.schema.fields[:-1]).add(
        "piece", from_arrow_type(SEGMENT_TYPE)
    )
    return serialized_df.mapInArrow(
        partial(spool_entries, spool_folder, payloads.keys), schema
    )


def write_latest_document(
    states: DataFrame, settings: ExportSettings, as_of: datetime, messages: int
) -> DataFrame:
    """Write the latest snapshot of each aircraft to a single document named ``settings.latest_name``, if set."""
    payload = build_rolling_payload(states, as_of, messages)
    return write_documents(
        payload, settings.folder, F.lit(settings.latest_name).cast("string")
    )


class DeliveryQueue:
    """A queue of finalized documents, keyed by path and storing the latest content digest.

    Each export area has its own table, so a replay can run concurrently with live mode.
    """

    def __init__(self, spark: SparkSession, settings: ExportSettings):
        schema = "path string, file_name string, sha256 string, aircraft long"
        folder = settings.table_folder("delivery_queue")
        self._tables = {
            area: VersionedTable(
                spark, f"{folder}/{area}", schema, merge=upsert_by("path")
            )
            for area in ExportArea
        }

    def add(
        self, area: ExportArea, receipts: DataFrame, batch_name: str | None = None
    ) -> None:
        """Enqueue the documents just written to ``area``, unless ``batch_name`` has already been enqueued."""
        self._tables[area].append(receipts, batch_name)

    def read(self, *areas: ExportArea) -> DataFrame:
        """Return all documents ever enqueued in ``areas`` (default: all areas).

        The delivery ledger determines which of them are still pending.
        """
        return reduce(
            DataFrame.unionByName,
            (self._tables[area].read() for area in areas or ExportArea),
        )

    def last_batches(self) -> set[str]:
        """Return the latest batch identifier of each area, for cheap change detection."""
        return {table.last_batch() for table in self._tables.values()} - {None}


def write_session_documents(
    payloads: Payloads,
    settings: ExportSettings,
    area: ExportArea = ExportArea.SESSIONS,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Write finalized payloads using each header's ``file_name`` and enqueue them for delivery.

    ``folders`` lists the header columns used as subfolder names within ``area`` and defaults to the payload keys.
    Full-session documents are written even if they have no aircraft; other areas skip empty payloads.
    """
    path = document_path(area, *(folders or payloads.keys))
    receipts = write_documents(
        payloads, settings.folder, path, skip_empty=area != ExportArea.SESSIONS
    )
    DeliveryQueue(receipts.sparkSession, settings).add(area, receipts)
    return receipts
