"""Tests for exports from raw recorder tables (no row IDs or storage timestamps) in files and embedded Derby."""

import uuid
from datetime import date
from pathlib import Path

import pytest

from airledger import schemas
from airledger.exports.replay import replay_day
from airledger.ingest.stores import SnapshotStore
from airledger.sources.tables import ParquetFolderSource
from tests import scenario
from tests.builders import at, create_df, snapshot

TIE_TIMESTAMP = at("05-09 10:30")
TIED_SNAPSHOTS = [
    snapshot(0, None, TIE_TIMESTAMP, snapshot='{"icao": "BBB222"}'),
    snapshot(0, None, TIE_TIMESTAMP, snapshot='{"icao": "bbb111"}'),
    snapshot(0, None, TIE_TIMESTAMP),
    *[
        snapshot(0, "AAA111", TIE_TIMESTAMP, altitude=altitude)
        for altitude in (100, 200, 200, 300)
    ],
    snapshot(0, "CCC333", TIE_TIMESTAMP),
]


def iter_recorder_tables(spark, snapshots):
    rows_by_table = {
        schemas.SNAPSHOTS: snapshots,
        schemas.MESSAGES: scenario.MESSAGES,
        schemas.SESSIONS: scenario.SESSIONS,
    }
    for table, rows in rows_by_table.items():
        excluded_columns = (
            schemas.MESSAGE_DETAIL_COLUMNS
            if table is schemas.MESSAGES
            else schemas.METADATA_COLUMNS
        )
        yield table, create_df(spark, table.without(excluded_columns), rows).coalesce(1)


def create_file_source(spark, folder, snapshots):
    source = ParquetFolderSource(spark, str(folder))
    for table, df in iter_recorder_tables(spark, snapshots):
        df.write.parquet(source.path(table))
    return source


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return create_file_source(
        spark, tmp_path_factory.mktemp("recorder"), scenario.SNAPSHOTS + TIED_SNAPSHOTS
    )


def test_snapshot_store_requires_metadata_columns(spark, files, tmp_path):
    with pytest.raises(ValueError, match="snapshot_id, stored_at"):
        SnapshotStore(spark, str(tmp_path)).add(files.snapshots())
