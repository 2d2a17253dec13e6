"""Jobs distribute work and return the same results when one key or timestamp accounts for a third of the rows."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from airledger import workspace
from airledger.analytics import proximity
from airledger.exports.sessions import export_sessions
from airledger.operators import joins
from airledger.operators.joins import HotKeys
from airledger.operators.ordering import RANGE_COLUMN
from airledger.operators.payloads import order_by_recency
from airledger.operators.sequences import with_previous_row
from airledger.plans import aircraft, archive, models, streams, tracks, traffic
from airledger.sinks import documents
from tests.builders import at, read_documents, collect_sorted_rows, session, snapshot
from tests.compare import assert_same_rows, run_sql
from tests.scenario import hexes

START = at("05-09 10:00")
CROWDED = at("05-09 10:30")
END = at("05-09 11:00")


@pytest.fixture(autouse=True)
def many_small_tasks(spark_options):
    """Make Spark treat the small test tables as it would large ones."""
    spark_options(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


@pytest.fixture
def crowded_source(source_of):
    """Create three sessions: a small one, a skewed one with 900 aircraft at one timestamp, and an empty one."""
    skewed_rows = [
        snapshot(i, f"{i:06X}", CROWDED, callsign="ÉTÉ,1") for i in range(900)
    ]
    early_rows = [snapshot(900 + i, f"FFFFF{i}", START) for i in range(3)]
    sessions = [
        session(1, START, CROWDED),
        session(2, START, END),
        session(3, END, END),
    ]
    return source_of(snapshots=skewed_rows + early_rows, sessions=sessions)


def assert_skewed_data_exported(spark, settings):
    early_hexes = ["fffff2", "fffff1", "fffff0"]
    skewed_hexes = [f"{i:06x}" for i in reversed(range(900))]
    written = read_documents(settings.folder)
    assert [hexes(written[path]) for path in sorted(written)] == [
        early_hexes,
        skewed_hexes + early_hexes,
        [],
    ]
    for path, aircraft_count, digest in collect_sorted_rows(
        documents.DeliveryQueue(spark, settings).read(), "path", "aircraft", "sha256"
    ):
        content = Path(settings.folder, path).read_bytes()
        assert (
            content.decode()
            == json.dumps(written[path], separators=(",", ":"), ensure_ascii=False)
            + "\n"
        )
        assert (aircraft_count, digest) == (
            len(written[path]["aircraft"]),
            hashlib.sha256(content).hexdigest(),
        )


def test_large_document_is_sorted_and_rendered_across_tasks(
    spark, crowded_source, export, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared folder"
    monkeypatch.setattr(
        workspace, "new_folder", lambda spark, purpose: str(shared_dir / purpose)
    )
    payloads = export_sessions(crowded_source, export)
    assert (
        max(
            size
            for (size,) in collect_sorted_rows(
                payloads.entries.groupBy(RANGE_COLUMN).count(), "count"
            )
        )
        < 200
    )
    assert_skewed_data_exported(spark, export)
    assert list(shared_dir.iterdir()) == []


def test_task_retries_produce_identical_documents(
    spark, crowded_source, export, monkeypatch
):
    def fail_first_attempt(task):
        def wrapper(*args):
            for batch in task(*args):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise InterruptedError

        return wrapper

    for name in ("spool_entries", "join_pieces"):
        monkeypatch.setattr(
            documents, name, fail_first_attempt(getattr(documents, name))
        )
    export_sessions(crowded_source, export)
    assert_skewed_data_exported(spark, export)
    assert not list(Path(export.folder).rglob(".draft-*"))


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_row_numbers_are_consecutive_across_range_partitions(spark, keys):
    snapshot_id = F.col("snapshot_id")
    df = spark.range(-500, 2500).toDF("snapshot_id")
    df = df.withColumns(
        {
            "group": F.when(snapshot_id % 2 == 0, 7).otherwise(snapshot_id % 40),
            "captured_at": F.timestamp_seconds(
                F.when(snapshot_id % 3 == 0, 0).otherwise(snapshot_id * 7 % 100)
            ),
        }
    )
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("captured_at"), F.desc("snapshot_id")
    )
    expected_df = df.withColumn("entry_no", F.row_number().over(recency_window))
    assert_same_rows(
        order_by_recency(df, keys).select(*expected_df.columns), expected_df
    )


def test_burst_within_one_time_slice_is_sorted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 100)
    df = spark.range(6000).withColumns(
        {"hex": F.lit("f0beac"), "at": F.timestamp_millis(F.col("id") * 5)}
    )
    lagged_df = with_previous_row(df, keys=["hex"], order=["at"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_sorted_rows(
        lagged_df.withColumn("before", F.col("previous.id")),
        "id",
        "before",
        "place",
        "task",
    )
    assert [row[:3] for row in rows] == [
        (i, i - 1 if i else None, i + 1) for i in range(6000)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 1500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_balances_partitions_and_matches_plain_join(spark, how):
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 3 == 0, 5).when(row_id % 7 != 0, row_id % 200).cast("int")
    )
    df = spark.range(9000).withColumn("key", join_key)
    lookup_df = spark.range(300).select(
        (row_id % 150).alias("key"), row_id.alias("value")
    )
    hot_keys = HotKeys.of(df, ["key"], max_rows=100)
    joined_df = hot_keys.join(df, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert not HotKeys.of(df, ["id"], max_rows=100)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (aircraft.callsign_history, aircraft.CALLSIGN_HISTORY_SQL),
        (aircraft.emergency_episodes, aircraft.EMERGENCY_EPISODES_SQL),
        (aircraft.linked_addresses, aircraft.LINKED_ADDRESSES_SQL),
        (aircraft.message_state_lookup, aircraft.MESSAGE_STATE_LOOKUP_SQL),
        (archive.archive_retention, archive.ARCHIVE_RETENTION_SQL),
        (streams.stream_message_match, streams.STREAM_MESSAGE_MATCH_SQL),
        (tracks.close_approaches, tracks.CLOSE_APPROACHES_SQL),
        (tracks.position_jumps, tracks.POSITION_JUMPS_SQL),
        (tracks.session_tracks, tracks.SESSION_TRACKS_SQL),
        (traffic.traffic_hotspots, traffic.TRAFFIC_HOTSPOTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_hot_key_handling_preserves_query_results(
    spark, awkward, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 1)
    monkeypatch.setattr(proximity, "MAX_FIXES_PER_CELL", 1)
    assert_same_rows(query(spark, awkward), run_sql(statement, awkward))


def test_visits_retain_all_snapshots_with_skewed_time_buckets(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 1)
    columns = ["hex", "visit_no", "first_seen", "last_seen", "snapshots"]
    expected = run_sql(aircraft.AIRCRAFT_VISITS_SQL, awkward).select(columns)
    assert_same_rows(models.track_anomalies(spark, awkward).select(*columns), expected)
