"""Test helpers for building small input tables and reading job output."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airledger import schemas
from airledger.schemas import Table

TABLES = {
    "snapshots": schemas.SNAPSHOTS,
    "messages": schemas.MESSAGES,
    "sessions": schemas.SESSIONS,
    "polls": schemas.POLLS,
    "requests": schemas.REPLAY_REQUESTS,
    "archive": schemas.ARCHIVE,
}


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM[:SS[.ffffff]]`` as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=timezone.utc)


def snapshot(
    snapshot_id: int, icao: str | None, captured_at: datetime | None, **overrides
) -> dict:
    """Build a snapshot row. ``stored_at`` defaults to the capture time."""
    stored_at = captured_at or at("03-01 00:00")
    return {
        "snapshot_id": snapshot_id,
        "icao": icao,
        "captured_at": captured_at,
        "stored_at": stored_at,
    } | overrides


def session(
    session_id: int, started_at: datetime | None, ended_at: datetime | None
) -> dict:
    """Build a session row."""
    return {"id": session_id, "started_at": started_at, "ended_at": ended_at}


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def append_parquet_file(folder: str | Path, table: Table, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with an increasing modification time so streams read the files in order."""
    table_folder = Path(folder) / f"{table.name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_folder.iterdir()))
    path = table_folder / f"part-{file_index:04d}.parquet"
    pq.write_table(to_arrow_table(table, rows), path)
    os.utime(path, (1_800_000_000 + file_index,) * 2)


def write_tables(folder: Path, **rows: list[dict] | None) -> str:
    """Write all input tables to a folder. Omitted tables are written empty, and those set to ``None`` are skipped."""
    for name, table in TABLES.items():
        if rows.get(name, []) is not None:
            append_parquet_file(folder, table, rows.get(name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first and timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_documents(folder: str) -> dict[str, dict]:
    """Parse every JSON document under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): json.loads(path.read_text())
        for path in Path(folder).rglob("*.json")
    }


def get_write_markers(folder: str) -> dict[str, tuple[int, int]]:
    """Return the inode and modification time of each JSON document under a folder, for detecting rewrites."""
    paths = Path(folder).rglob("*.json")
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in paths
    }
