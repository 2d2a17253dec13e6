"""Tests for incremental, idempotent ingestion and maintenance of the stored tables."""

from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from airledger import schemas
from airledger.exports.replay import replay_day
from airledger.exports.sessions import export_sessions
from airledger.ingest.aircraft_state import AircraftStates
from airledger.ingest.archive import AircraftRegistry, load_archive
from airledger.ingest.dedup import deduplicate_snapshots
from airledger.ingest.stores import SessionStore, SnapshotStore, Warehouse
from airledger.ingest.validation import validate_snapshots
from airledger.operators.observations import filter_window
from airledger.plans.archive import ARCHIVE_MERGE_SQL
from airledger.plans.ingest import AIRCRAFT_STATE_UPSERT_SQL, SNAPSHOT_INGEST_SQL
from airledger.sinks.tables import read_published
from airledger.sources.archive import read_document_folder
from airledger.sources.tables import ParquetFolderSource, conform_to_schema
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    read_documents,
    create_df,
    collect_sorted_rows,
    session,
    snapshot,
)
from tests.compare import assert_same_rows, run_sql
from tests.scenario import RECORDING, REPLAY_PATH, hexes


def test_snapshot_store_handles_redelivered_and_extended_batches(
    spark, source_of, tmp_path
):
    rows = sorted(
        generate_edge_case_tables(seed=2)["snapshots"], key=lambda row: row["stored_at"]
    )
    batches = [
        list(batch)
        for _, batch in groupby(rows, key=lambda row: row["stored_at"].date())
    ]
    store = SnapshotStore(spark, str(tmp_path))
    source = source_of(snapshots=rows)
    for batch_rows in [batches[0], batches[1][:5], batches[1], batches[0], [], rows]:
        store.add(create_df(spark, schemas.SNAPSHOTS, batch_rows))
    assert_same_rows(
        conform_to_schema(store.read(), schemas.SNAPSHOTS), source.snapshots()
    )
    assert_same_rows(store.summary(), run_sql(SNAPSHOT_INGEST_SQL, source.folder))


def test_rejects_input_with_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="adsb_snapshots lacks .* squawk"):
        SnapshotStore(spark, str(tmp_path)).add(
            create_df(spark, schemas.SNAPSHOTS, []).drop("squawk")
        )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    naive_df = spark.createDataFrame(
        [(1, dst_gap_timestamp)], "tick_id long, polled_at timestamp_ntz"
    )
    source = ParquetFolderSource(spark, str(tmp_path))
    naive_df.write.parquet(source.path(schemas.POLLS))
    streamed_rows = []
    writer = source.stream(schemas.POLLS).writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(
            collect_sorted_rows(batch_df, "polled_at")
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert streamed_rows == [(at("03-08 02:30:00.123456"),)]
    assert collect_sorted_rows(source.read(schemas.POLLS), "polled_at") == streamed_rows
    assert (
        collect_sorted_rows(conform_to_schema(naive_df, schemas.POLLS), "polled_at")
        == streamed_rows
    )


def test_warehouse_exports_prune_date_partitions(spark, source_of, tmp_path, export):
    source = source_of(**RECORDING)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.snapshot_store.add(source.snapshots())
    warehouse.session_store.merge(source.sessions(), date(2026, 5, 10))
    for _ in range(2):
        warehouse.message_store.catch_up(source.stream(schemas.MESSAGES))
    assert (
        filter_window(
            warehouse.messages(), "received_at", at("05-08 00:00"), None
        ).count()
        == 5
    )

    # Corrupt the previous day's files so that the replay fails if it reads them.
    previous_day_files = list(
        tmp_path.glob("warehouse/**/*e_day=2026-05-08/**/*.parquet")
    )
    assert len(previous_day_files) == 2
    for path in previous_day_files:
        path.write_bytes(b"not parquet")
    replay_day(warehouse, export, date(2026, 5, 9), at("06-01 00:00"))
    document = read_documents(export.folder)[REPLAY_PATH]
    assert (hexes(document), document["messages"]) == (["abc123", "def456"], 3)


def test_sessions_are_upserted_and_never_deleted(spark, tmp_path):
    start, end = at("03-01 10:00"), at("03-02 10:00")
    days = [date(2026, 3, day) for day in (2, 3, 4)]
    extracts = [
        [session(1, start, None), session(2, start, None), session(3, start, end)],
        [session(1, start, end), session(2, start, None), session(4, None, None)],
        [session(1, start, end), session(3, start, None)],
    ]
    for i in (0, 1, 1, 0, 2):
        SessionStore(spark, str(tmp_path)).merge(
            create_df(spark, schemas.SESSIONS, extracts[i]), days[i]
        )
    assert collect_sorted_rows(
        SessionStore(spark, str(tmp_path)).read(),
        "id",
        "ended_at",
        "inserted_on",
        "changed_on",
    ) == [
        (1, end, days[0], days[1]),
        (2, None, days[0], days[0]),
        (3, None, days[0], days[2]),
        (4, None, days[1], days[1]),
    ]


def test_aircraft_states_resume_at_first_unmerged_batch(spark, awkward, tmp_path):
    snapshots_df = ParquetFolderSource(spark, awkward).snapshots()
    for input_df in [
        filter_window(snapshots_df, "stored_at", None, at("03-09 00:00")),
        snapshots_df,
        snapshots_df,
    ]:
        AircraftStates(spark, str(tmp_path)).merge_batches(input_df)
    assert_same_rows(
        AircraftStates(spark, str(tmp_path)).read(),
        run_sql(AIRCRAFT_STATE_UPSERT_SQL, awkward),
    )


def test_remerging_days_with_late_rows_matches_single_merge(spark, tmp_path):
    initial_rows = [
        snapshot(1, "ABC123", at("03-01 10:00")),
        snapshot(2, "ABC123", at("03-02 10:00")),
    ]
    future_dated_row = snapshot(
        3, "ABC123", at("03-02 12:00"), stored_at=at("03-01 20:00")
    )
    all_rows = [
        *initial_rows,
        future_dated_row,
        snapshot(4, "DEF456", at("03-02 20:00")),
    ]

    def merge_and_collect(rows):
        states = AircraftStates(spark, str(tmp_path))
        states.merge_batches(create_df(spark, schemas.SNAPSHOTS, rows))
        return collect_sorted_rows(
            states.read(), "hex", "snapshot_id", "writes", "snapshots"
        )

    assert merge_and_collect(initial_rows) == [("abc123", 2, 2, 2)]
    assert merge_and_collect(all_rows) == [("abc123", 3, 1, 3), ("def456", 4, 1, 1)]
    files_before = set(tmp_path.rglob("*"))
    assert (
        merge_and_collect(all_rows) == merge_and_collect(initial_rows)
        and set(tmp_path.rglob("*")) == files_before
    )


def test_every_snapshot_is_accepted_or_quarantined_unchanged(spark, awkward, tmp_path):
    snapshots_df = ParquetFolderSource(spark, awkward).snapshots()
    accepted_df, quarantined_df = validate_snapshots(snapshots_df, str(tmp_path))
    assert (
        accepted_df.count() > 0
        and quarantined_df.filter(F.size("broken_rules") == 0).isEmpty()
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("broken_rules")), snapshots_df
    )


def test_deduplication_keeps_highest_snapshot_id(spark, tmp_path):
    earlier = at("03-01 00:00")
    later = at("03-02 00:00")
    rows = [
        snapshot(1, "ABC123", earlier, speed=float("nan")),
        snapshot(9, "ABC123", earlier, speed=float("nan"), stored_at=later),
        snapshot(2, "ABC123", earlier, speed=float("nan"), callsign=""),
        snapshot(3, "abc123", earlier, speed=float("nan")),
    ]
    deduped_df = deduplicate_snapshots(
        create_df(spark, schemas.SNAPSHOTS, rows), str(tmp_path)
    )
    assert collect_sorted_rows(
        deduped_df, "snapshot_id", "copies", "first_stored_at"
    ) == [(2, 1, earlier), (3, 1, earlier), (9, 2, earlier)]
    assert_same_rows(
        conform_to_schema(deduped_df, schemas.SNAPSHOTS),
        create_df(spark, schemas.SNAPSHOTS, rows[1:]),
    )


def test_exported_documents_round_trip_unchanged(spark, recorded, tmp_path, export):
    exported_df = export_sessions(
        ParquetFolderSource(spark, recorded), export
    ).flattened()
    loaded_df = load_archive(
        read_document_folder(spark, f"{export.folder}/sessions"),
        str(tmp_path / "loaded"),
    )
    columns = [name for name in loaded_df.columns if name in exported_df.columns]
    session_id = F.substring_index("path", "/", 1).cast("long").alias("session_id")
    assert_same_rows(
        loaded_df.select(session_id, *columns),
        exported_df.select("session_id", *columns),
    )


def test_invalid_files_are_quarantined_with_reason(spark, tmp_path):
    # The malformed bodies are synthetic test data.
    bodies = {
        "a/aircraft_1.json": '{"now": 1, "aircraft": []}',
        "a/aircraft_2.json": '{"now": 1, "aircraft": [',
        "a/aircraft_3.json": '{"now": "1", "aircraft": []}',
        "a/aircraft_4.json.tmp": '{"now": 1, "aircraft": [{"hex": "abc123"}]}',
    }
    files = [
        {"path": path, "modified_at": at("02-01 00:00"), "body": body}
        for path, body in bodies.items()
    ]
    assert load_archive(
        create_df(spark, schemas.ARCHIVE, files), str(tmp_path)
    ).isEmpty()
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path)).filter("outcome = 'quarantined'"),
        "path",
        "reason",
    ) == [
        ("a/aircraft_2.json", "unreadable"),
        ("a/aircraft_3.json", "bad_shape"),
        ("a/aircraft_4.json.tmp", "not_a_document"),
    ]


def test_registry_merges_are_idempotent_and_order_independent(spark, awkward, tmp_path):
    source = ParquetFolderSource(spark, awkward)
    registry = AircraftRegistry(spark, str(tmp_path))
    for _ in range(2):
        registry.merge_snapshots(source.snapshots())
        registry.merge_archive(source.read(schemas.ARCHIVE))
    assert_same_rows(registry.read(), run_sql(ARCHIVE_MERGE_SQL, awkward))


def test_registry_retains_history_after_source_rows_are_deleted(spark, tmp_path):
    rows = [snapshot(hour, "ABC123", at(f"03-01 {hour}:00")) for hour in (10, 20, 22)]
    registry = AircraftRegistry(spark, str(tmp_path))
    for source_rows in (rows[:2], rows[2:]):
        registry.merge_snapshots(create_df(spark, schemas.SNAPSHOTS, source_rows))
    expected_range = (at("03-01 10:00").timestamp(), at("03-01 22:00").timestamp())
    assert collect_sorted_rows(registry.read(), "first_epoch", "last_epoch") == [
        expected_range
    ]
