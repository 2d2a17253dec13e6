"""Tests for atomic, idempotent batch writes to versioned tables and for shared storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger.sinks import tables
from airledger.sinks.tables import (
    VersionedTable,
    keep_all,
    publish,
    read_published,
    upsert_by,
)
from airledger.workspace import new_folder, get_shared_folder
from tests.builders import collect_sorted_rows

SCHEMA = "key long, value string"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.is_new() and table.read().isEmpty()
    df = spark.range(4).select(F.col("id").alias("key"), F.lit("a").alias("value"))
    with pytest.raises(Exception, match="lost"):
        table.append(
            df.withColumn(
                "value", F.when(F.col("key") == 3, F.raise_error("lost")).otherwise("a")
            ),
            "one",
        )
    assert table.is_new() and table.read().isEmpty()
    table.append(df, "one")
    table.append(df, "one")
    assert (table.batches(), table.read().count()) == ({"one"}, 4)


def test_count_reflects_appends_and_replacements(spark, tmp_path):
    writer, reader = (VersionedTable(spark, str(tmp_path), "id long") for _ in range(2))
    counts = [reader.count()]
    for write, row_count in [
        (writer.append, 3),
        (writer.append, 4),
        (writer.replace, 2),
        (writer.append, 1),
    ]:
        write(spark.range(row_count, numPartitions=1))
        counts.append(reader.count())
    assert counts == [0, 3, 7, 2, 3]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_VERSIONS", 2)
    table, expected = (
        VersionedTable(spark, str(tmp_path), SCHEMA, merge=upsert_by("key")),
        {},
    )
    for updates in [
        {1: "ab", 2: "c"},
        {1: "d"},
        {2: "ef", 3: "g"},
        {3: "h"},
        {1: "ij"},
    ]:
        table.append(
            spark.createDataFrame(
                [(key, value) for key in updates for value in updates[key]], SCHEMA
            )
        )
        expected |= updates
        assert collect_sorted_rows(table.read(), "key", "value") == [
            (key, value) for key in expected for value in expected[key]
        ]


def test_compaction_limits_folder_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_VERSIONS", 4)
    table = VersionedTable(spark, str(tmp_path), "id long", merge=keep_all)
    for i in range(24):
        table.append(spark.range(i, i + 1, numPartitions=1), str(i))
    assert collect_sorted_rows(table.read(), "id") == [(i,) for i in range(24)]
    assert collect_sorted_rows(table.read_last_batch(), "id") == [(23,)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert spark.read.parquet(str(tmp_path)).filter("id = 0").count() <= 4


def test_reader_keeps_its_version_when_table_is_replaced(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    original_df = publish(spark.range(2), str(tmp_path))
    publish(original_df.select((F.col("id") + 10).alias("id")), str(tmp_path))
    assert collect_sorted_rows(original_df, "id") == [(0,), (1,)]
    assert collect_sorted_rows(read_published(spark, str(tmp_path)), "id") == [
        (10,),
        (11,),
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_SUPERSEDED_VERSIONS", 1)
    VersionedTable(spark, str(tmp_path), "id long").replace(spark.range(1), "earlier")
    table = VersionedTable(spark, str(tmp_path), "id long")
    for write, batch_id in [
        (table.append, "a"),
        (table.replace, "b"),
        (table.replace, "c"),
        (table.append, "d"),
    ]:
        write(spark.range(1), batch_id)
        table.discard_own_history()
    assert (table.batches(), table.read().count()) == ({"earlier", "b", "c", "d"}, 2)


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_folder(configured_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
