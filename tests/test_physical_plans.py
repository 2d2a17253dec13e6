"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from airledger.functions.times import SECOND, timestamp_literal
from airledger.operators import joins
from airledger.operators.matching import count_supporting_messages
from airledger.plans import exports, records, sessions, tracks


@pytest.fixture
def plan_of(capsys, spark_options):
    spark_options({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_window_assignment_uses_broadcast_join_and_predicate_pushdown(
    spark, recorded, plan_of
):
    plan = plan_of(sessions.assign_to_windows(spark, recorded))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(captured_at.*LessThan\(captured_at", plan
    )
    assert (
        "ReadSchema: struct<snapshot_id:bigint,icao:string,captured_at:timestamp>"
        in plan
    )


def test_window_assignment_uses_sort_merge_join_above_broadcast_limit(
    spark, recorded, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    plan = plan_of(sessions.assign_to_windows(spark, recorded))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_payload_assembly_prunes_columns_and_selects_latest_rows_before_shuffle(
    spark, recorded, plan_of
):
    plan = plan_of(exports.assemble_payloads(spark, recorded))
    assert re.search(
        r"Exchange hashpartitioning\(icao.*\n.*WindowGroupLimit .* 1, Partial", plan
    )
    assert "captured_at:timestamp,lat:double,lon:double,snapshot:string>" in plan


def test_cleaning_runs_in_jvm_and_parses_each_row_once(spark, recorded, plan_of):
    plan = plan_of(
        records.aircraft_records(spark, recorded).filter("hex != '' AND gs > 0")
    )
    assert plan.count("from_json(ArrayType") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [tracks.position_jumps, tracks.close_approaches])
def test_position_fixes_are_scanned_once(spark, recorded, plan_of, query):
    result_df = query(spark, recorded)
    result_df.collect()
    assert plan_of(result_df).count("FileScan") == 1


def test_heavily_duplicated_key_triggers_adaptive_skew_join(
    spark, spark_options, plan_of
):
    spark_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    is_duplicate = F.col("id") % 3 == 0
    events_df = spark.range(300_000, numPartitions=8).select(
        F.col("id").alias("snapshot_id"),
        F.when(is_duplicate, "f0beac")
        .otherwise(F.hex(F.col("id") % 5000))
        .alias("hex"),
        F.when(is_duplicate, timestamp_literal(0))
        .otherwise(F.timestamp_seconds("id"))
        .alias("at"),
    )
    matches_df = count_supporting_messages(
        events_df, events_df.withColumn("messages", F.lit(1)), 5 * SECOND
    )
    assert sorted(matches_df.toArrow()["messages"].unique().to_pylist()) == [1, 100_000]
    assert "skew=true" in plan_of(matches_df)
