"""Validate exported documents, load their entries, and merge them into an all-time aircraft registry."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import full_match
from airledger.functions.times import epoch_seconds
from airledger.operators.observations import filter_sightings
from airledger.settings import DEFAULT_PREFIX
from airledger.sinks.tables import VersionedTable, publish
from airledger.sources.archive import (
    document_kind,
    get_entry_field,
    file_name,
    parse_documents,
    verdict,
)

_LOADED_KEYS = (
    "flight",
    "r",
    "t",
    "desc",
    "squawk",
    "alt_baro",
    "baro_rate",
    "gs",
    "track",
    "lat",
    "lon",
)
_ENTRY_COLUMNS = ("path", "entry_no", "hex", *_LOADED_KEYS, "observed_epoch")


def validate_archive(files: DataFrame, folder: str) -> DataFrame:
    """Write a validation result per file, with counts of unusable entries for valid files. Requires no shuffle."""
    entries = F.when(F.col("verdict") == "ok", F.col("aircraft"))
    hexes = F.filter(
        F.transform(entries, lambda entry: F.lower(get_entry_field(entry, "hex"))),
        lambda text: text != "",
    )
    without_position = F.filter(
        entries,
        lambda entry: get_entry_field(entry, "lat").isNull()
        | get_entry_field(entry, "lon").isNull(),
    )
    validation_results = (
        parse_documents(files)
        .withColumn("verdict", verdict())
        .withColumn("hexes", hexes)
        .select(
            "path",
            document_kind().alias("kind"),
            "verdict",
            F.array_size(entries).cast("long").alias("entries"),
            (F.array_size(entries) - F.array_size("hexes"))
            .cast("long")
            .alias("without_hex"),
            F.array_size(without_position).cast("long").alias("without_position"),
            (F.array_size("hexes") - F.array_size(F.array_distinct("hexes")))
            .cast("long")
            .alias("repeated_hexes"),
        )
    )
    return publish(validation_results, f"{folder}/verdicts")


def _with_rejection_reason(files: DataFrame) -> DataFrame:
    """Parse the files and set a rejection ``reason`` on those that cannot be loaded."""
    reason = (
        F.when(~full_match(file_name(), rf"{DEFAULT_PREFIX}.*\.json"), "not_a_document")
        .when(~F.col("is_json"), "unreadable")
        .when(F.col("now").isNull() | F.col("aircraft").isNull(), "bad_shape")
    )
    return parse_documents(files).withColumn("reason", reason)


def _parse_entries_and_rejections(files: DataFrame) -> DataFrame:
    """Return a typed row per entry with a non-empty ``hex``, plus a row with a ``reason`` per rejected file."""
    entry = F.col("entry")
    is_rejected = F.col("reason").isNotNull()
    diagnostic_columns = ("modified_at", "body")
    entries = F.posexplode_outer(F.when(~is_rejected, F.col("aircraft"))).alias(
        "place", "entry"
    )
    return (
        _with_rejection_reason(files)
        .withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in diagnostic_columns}
        )
        .select("path", "now", "reason", *diagnostic_columns, entries)
        .select(
            "path",
            (F.col("place") + 1).cast("long").alias("entry_no"),
            F.lower(get_entry_field(entry, "hex")).alias("hex"),
            *[get_entry_field(entry, key).alias(key) for key in _LOADED_KEYS],
            (F.col("now") - get_entry_field(entry, "seen")).alias("observed_epoch"),
            "reason",
            *diagnostic_columns,
        )
        .filter((F.col("hex") != "") | is_rejected)
    )


def parse_archive_entries(files: DataFrame) -> DataFrame:
    """Return a typed row per entry with a non-empty ``hex``, skipping files that cannot be loaded."""
    return (
        _parse_entries_and_rejections(files)
        .filter(F.col("reason").isNull())
        .select(*_ENTRY_COLUMNS)
    )


def load_archive(files: DataFrame, folder: str) -> DataFrame:
    """Write the entries to ``outcome=loaded`` and return them. Rejected files go to ``outcome=quarantined``.

    Both partitions come from a single write, so each file body is parsed once. Requires no shuffle.
    """
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    published = publish(
        _parse_entries_and_rejections(files).withColumn("outcome", outcome),
        folder,
        partition_by=["outcome"],
    )
    return published.filter(F.col("outcome") == "loaded").select(*_ENTRY_COLUMNS)


class AircraftRegistry:
    """Registry of every aircraft seen in archived documents or the snapshot table.

    Statistics are stored separately per source. A later merge can only extend an aircraft's time range and increase
    its counts, so merges are idempotent and order-independent, and nothing is lost when a source is pruned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "hex string, origin string, documents long, snapshots long, first_epoch double, last_epoch double"
        self._table = VersionedTable(spark, folder, schema, merge=_merge_lifetime_stats)

    def merge_archive(self, files: DataFrame) -> None:
        """Merge the timestamped entries of a full archive into the registry."""
        per_document = (
            parse_archive_entries(files)
            .filter(F.col("observed_epoch").isNotNull())
            .groupBy("hex", "path")
            .agg(
                F.min("observed_epoch").alias("first_epoch"),
                F.max("observed_epoch").alias("last_epoch"),
            )
        )
        self._merge(
            "archive",
            per_document.withColumns({"documents": F.lit(1), "snapshots": F.lit(0)}),
        )

    def merge_snapshots(self, snapshots: DataFrame) -> None:
        """Merge the sightings of a full snapshot table into the registry."""
        seen_at = epoch_seconds("captured_at")
        stats_columns = {
            "documents": F.lit(0),
            "snapshots": F.lit(1),
            "first_epoch": seen_at,
            "last_epoch": seen_at,
        }
        self._merge("database", filter_sightings(snapshots).withColumns(stats_columns))

    def read(self) -> DataFrame:
        """Return one row per aircraft; ``origin`` is ``archive``, ``database`` or ``both``."""
        origin = F.when(F.count("*") > 1, "both").otherwise(F.min("origin"))
        return (
            self._table.read()
            .groupBy("hex")
            .agg(origin.alias("origin"), *_lifetime_aggregates(F.sum))
        )

    def _merge(self, origin: str, stats: DataFrame) -> None:
        self._table.append(
            stats.groupBy("hex")
            .agg(*_lifetime_aggregates(F.sum))
            .withColumn("origin", F.lit(origin))
        )


def _merge_lifetime_stats(merges: DataFrame) -> DataFrame:
    return merges.groupBy("hex", "origin").agg(*_lifetime_aggregates(F.max))


def _lifetime_aggregates(combine_counts: Callable[[str], Column]) -> list[Column]:
    return [
        combine_counts("documents").alias("documents"),
        combine_counts("snapshots").alias("snapshots"),
        F.min("first_epoch").alias("first_epoch"),
        F.max("last_epoch").alias("last_epoch"),
    ]
