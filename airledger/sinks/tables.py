"""Versioned Parquet tables with atomic batch commits."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airledger.sources.tables import empty_table
from airledger.workspace import list_child_names, exists, resolve_hadoop_path

VERSION = "version"
MAX_UNMERGED_VERSIONS = 16
KEPT_SUPERSEDED_VERSIONS = 60

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FOLDER_NAME = re.compile(rf"{VERSION}=(\d+)_since(\d+)_([\w.-]+)")

MergeFunction = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    """A version folder covering versions ``since`` through ``number``, inclusive."""

    number: int
    since: int
    batch: str
    path: str


class VersionedTable:
    """A single-writer table stored as a series of numbered Parquet folders.

    Each batch is written to a new folder and is committed once Spark adds its ``_SUCCESS`` marker.
    Writes are atomic and idempotent: readers never see a partial batch, interrupted writes are ignored,
    and already committed batches are skipped. Existing data is never overwritten.

    With ``merge``, appended batches are change sets. The function must reduce any consecutive batches, ordered
    by their ``version`` column, to their net changes. An upsert then writes only the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        merge: MergeFunction | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.merge = merge
        self.write_options = {**(write_options or {}), _WRITE_SUCCESS_MARKER: "true"}
        self._written_here: list[str] = []
        self._counted: set[_Version] = set()
        self._count = 0

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return {
            version.batch
            for version in _list_versions(self.spark, self.folder)
            if _is_committed(self.spark, version)
        }

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        attempts = [
            version
            for version in _list_versions(self.spark, self.folder)
            if version.batch == batch_name
        ]
        return any(_is_committed(self.spark, version) for version in attempts)

    def last_batch(self) -> str | None:
        """Return the name of the latest committed batch, if any."""
        latest_version = _latest_committed_version(self.spark, self.folder)
        return latest_version.batch if latest_version else None

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return self.last_batch() is None

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first commit."""
        return self._read(self._current_versions())

    def count(self) -> int:
        """Return the current row count, computed incrementally while the table is append-only."""
        current_versions = self._current_versions()
        if self.merge or not self._counted.issubset(current_versions):
            self._counted, self._count = set(), 0
        self._count += self._read(
            [version for version in current_versions if version not in self._counted]
        ).count()
        self._counted = set(current_versions)
        return self._count

    def read_last_batch(self) -> DataFrame:
        """Read the latest committed batch."""
        latest_version = _latest_committed_version(self.spark, self.folder)
        return self._read([latest_version] if latest_version else [])

    def append(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Append a batch, unless one with the same name is already committed."""
        if batch_name is None or not self.has(batch_name):
            if self.merge:
                self._merge_recent_versions()
            self._write(rows, batch_name, since=None)

    def replace(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Replace the table's contents, unless the batch is already committed. ``rows`` may derive from this table."""
        if batch_name is None or not self.has(batch_name):
            self._write(rows, batch_name, since=0)

    def discard_own_history(self) -> None:
        """Delete superseded versions written by this instance, retaining the most recent for active readers.

        Deleted batches can no longer be deduplicated by name, so use this only if the writer replays just its last batch.
        """
        current_paths = {version.path for version in self._current_versions()}
        superseded_paths = [
            path for path in self._written_here if path not in current_paths
        ]
        for path in superseded_paths[:-KEPT_SUPERSEDED_VERSIONS]:
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._written_here.remove(path)

    def _merge_recent_versions(self) -> None:
        """Compact recent versions to keep reads fast. A version is eligible once as many follow it as it covers."""
        current_versions = self._current_versions()
        if len(current_versions) >= MAX_UNMERGED_VERSIONS:
            latest = current_versions[-1]
            eligible_indexes = (
                i
                for i, v in enumerate(current_versions)
                if v.number - v.since < latest.number - v.number
            )
            to_compact = current_versions[next(eligible_indexes, 0) :]
            self._write(self._read(to_compact), latest.batch, since=to_compact[0].since)

    def _write(
        self, rows: DataFrame, batch_name: str | None, since: int | None
    ) -> None:
        number = (
            max(
                (version.number for version in _list_versions(self.spark, self.folder)),
                default=0,
            )
            + 1
        )
        folder_name = f"{VERSION}={number:010d}_since{number if since is None else since}_{batch_name or uuid.uuid4().hex}"
        if not _FOLDER_NAME.fullmatch(folder_name):
            raise ValueError(
                f"A batch name takes letters, digits, '_', '.' and '-', not {batch_name!r}"
            )
        writer = rows.select(*self.schema.names).write.options(**self.write_options)
        writer.parquet(
            f"{self.folder}/{folder_name}", partitionBy=self.partition_by or None
        )
        self._written_here.append(f"{self.folder}/{folder_name}")

    def _current_versions(self) -> list[_Version]:
        versions = []
        for version in reversed(_list_versions(self.spark, self.folder)):
            if (not versions or version.number < versions[-1].since) and _is_committed(
                self.spark, version
            ):
                versions.append(version)
        return versions[::-1]

    def _read(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(VERSION, StringType())])
        )
        df = reader.option("basePath", self.folder).parquet(
            *[version.path for version in versions]
        )
        if self.merge and len(versions) > 1:
            df = self.merge(df)
        return df.select(*self.schema.names)


def _list_versions(spark: SparkSession, folder: str) -> list[_Version]:
    matches = filter(None, map(_FOLDER_NAME.fullmatch, list_child_names(spark, folder)))
    return [
        _Version(int(match[1]), int(match[2]), match[3], f"{folder}/{match[0]}")
        for match in matches
    ]


def _is_committed(spark: SparkSession, version: _Version) -> bool:
    return exists(spark, f"{version.path}/_SUCCESS")


def _latest_committed_version(spark: SparkSession, folder: str) -> _Version | None:
    return next(
        (
            version
            for version in reversed(_list_versions(spark, folder))
            if _is_committed(spark, version)
        ),
        None,
    )


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps each key's rows from its latest batch. ``keys`` must be non-null."""

    def merge(changes: DataFrame) -> DataFrame:
        latest_versions_df = changes.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
        return changes.join(latest_versions_df, [*keys, VERSION], "left_semi")

    return merge


def keep_all(changes: DataFrame) -> DataFrame:
    """Return all rows unchanged. Use as a merge function to compact an append-only log of many small batches."""
    return changes


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the contents of the table in ``folder`` with ``rows`` and read them back."""
    table = VersionedTable(
        rows.sparkSession,
        folder,
        rows.schema,
        partition_by=partition_by,
        write_options=options,
    )
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version written to ``folder`` by :func:`publish`."""
    latest_version = _latest_committed_version(spark, folder)
    if latest_version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return spark.read.parquet(latest_version.path)
