"""Batch and streaming readers for input tables stored in a Parquet folder."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from airledger import schemas
from airledger.functions.times import timestamp_literal
from airledger.operators.observations import filter_window
from airledger.operators.records import with_hex
from airledger.schemas import Table
from airledger.workspace import exists, is_file

# A time range bound: a datetime, epoch microseconds, or None for unbounded.
type Bound = datetime | int | None


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def require_columns(df: DataFrame, table: Table) -> None:
    """Raise ``ValueError`` if a declared column is missing, since Spark would otherwise read it as nulls."""
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in table.schema.names if name not in actual_columns
    ]:
        raise ValueError(
            f"{table.name} lacks the column(s) {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the schema of ``table``. Timestamps without a time zone are treated as UTC."""
    require_columns(df, table)
    if df.schema == table.schema:
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        *[
            _cast_to_declared_type(field, source_types[field.name]).alias(field.name)
            for field in table.schema
        ]
    )


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column:
    if isinstance(source_type, TimestampNTZType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        epoch_seconds = (
            (F.col(field.name) - epoch).cast("interval second").cast("decimal(24,6)")
        )
        return F.timestamp_seconds(epoch_seconds)
    return F.col(field.name).cast(field.dataType)


class RecordingSource(ABC):
    """A source of the snapshots, messages and sessions tables. Each call reads the source's current state."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table`` with its declared schema."""

    def columns(self, table: Table) -> set[str]:
        """Return the lowercase names of the source's columns for ``table``."""
        return set(table.schema.names)

    def read_between(self, table: Table, start: Bound, end: Bound) -> DataFrame:
        """Read the rows of ``table`` whose time column falls in ``[start, end)``."""
        return filter_window(self.read(table), table.time_column, start, end)

    def observations(self, start: Bound = None, end: Bound = None) -> DataFrame:
        """Read snapshots captured in ``[start, end)`` for export, adding any metadata a raw recorder table lacks.

        If ``stored_at`` is missing, every row is treated as always available. If ``snapshot_id`` is missing, a
        surrogate key breaks ties deterministically: the greater exported address wins, then the row hash.
        """
        missing_columns = schemas.METADATA_COLUMNS - self.columns(schemas.SNAPSHOTS)
        df = self.read_between(schemas.SNAPSHOTS.without(missing_columns), start, end)
        if "snapshot_id" in missing_columns:
            # xxhash64 skips nulls, so add null flags to distinguish rows with the same value in different columns.
            row_hash = F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns])
            df = (
                with_hex(df)
                .withColumn("snapshot_id", F.struct("hex", row_hash.alias("content")))
                .drop("hex")
            )
        return (
            df.withColumn("stored_at", timestamp_literal(datetime.min))
            if "stored_at" in missing_columns
            else df
        )

    def message_times(self, start: Bound = None, end: Bound = None) -> DataFrame:
        """Read messages received in ``[start, end)`` without detail columns, since exports only count them."""
        return self.read_between(
            schemas.MESSAGES.without(schemas.MESSAGE_DETAIL_COLUMNS), start, end
        )

    def snapshots(self) -> DataFrame:
        """Read the aircraft state snapshots."""
        return self.read(schemas.SNAPSHOTS)

    def messages(self) -> DataFrame:
        """Read the raw message log. The result is empty if the source has none."""
        return self.read(schemas.MESSAGES)

    def message_total(self) -> int:
        """Return the total message count, as reported in rolling documents."""
        return self.message_times().count()

    def sessions(self) -> DataFrame:
        """Read the recording sessions."""
        return self.read(schemas.SESSIONS)


class RecorderView(RecordingSource):
    """A view of a source as its recorder wrote it, ignoring row IDs and storage timestamps even if present."""

    def __init__(self, source: RecordingSource):
        self.spark = source.spark
        self._source = source

    def columns(self, table: Table) -> set[str]:
        return self._source.columns(table) - schemas.METADATA_COLUMNS

    def read(self, table: Table) -> DataFrame:
        return self._source.read(table)

    def read_between(self, table: Table, start: Bound, end: Bound) -> DataFrame:
        return self._source.read_between(table, start, end)

    def message_total(self) -> int:
        return self._source.message_total()


class ParquetFolderSource(RecordingSource):
    """A source backed by a folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stored_schemas: dict[str, str] = {}

    def path(self, table: Table) -> str:
        """Return the path to ``table``."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        path = self.path(table)
        if table.optional and not exists(self.spark, path):
            return empty_table(self.spark, table.schema)
        return conform_to_schema(self._as_stored(path), table)

    def columns(self, table: Table) -> set[str]:
        return {name.lower() for name in self._as_stored(self.path(table)).columns}

    def _as_stored(self, path: str) -> DataFrame:
        if path not in self._stored_schemas:
            # Reading TIMESTAMP_NTZ as TIMESTAMP interprets values as UTC and preserves predicate pushdown.
            schema_ddl = self.spark.read.parquet(path).schema.toDDL()
            self._stored_schemas[path] = schema_ddl.replace(
                " TIMESTAMP_NTZ", " TIMESTAMP"
            )
        return self.spark.read.schema(self._stored_schemas[path]).parquet(path)

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Like :meth:`read`, for jobs where per-row processing costs far more than the scan.

        A table with only a few partitions is repartitioned across all cores. Larger tables already have
        enough parallelism, and single-partition tables are not worth the shuffle.
        """
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if 1 < df.rdd.getNumPartitions() < parallelism
            else df
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream that processes each file once, oldest first."""
        path = self.path(table)
        if is_file(self.spark, path) or (
            table.optional and not exists(self.spark, path)
        ):
            # The file source requires an existing directory or a glob, so express the path as a glob.
            path = f"{self.folder}/{{{table.name}.parquet}}"
        # By default, Spark ignores new files that are more than a week older than the latest one.
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)
