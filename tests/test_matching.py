"""The message state lookup uses a single shuffle for normal traffic and returns the same results under skew."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airledger.operators import joins
from airledger.plans import aircraft
from tests.builders import at, collect_sorted_rows, snapshot
from tests.compare import assert_same_rows, run_sql


def message(icao, received_at):
    return {"icao": icao, "received_at": received_at}


def test_unskewed_input_is_shuffled_and_sorted_once(spark, awkward, capsys):
    aircraft.message_state_lookup(spark, awkward).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("max_hot_keys", [100, 1])
def test_bursts_are_distributed_even_above_hot_key_limit(
    spark, spark_options, source_of, monkeypatch, max_hot_keys
):
    spark_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 100)
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", max_hot_keys)
    timestamps = [
        at("03-01 00:04") + timedelta(milliseconds=10 * step) for step in range(3_000)
    ]
    messages = [message(icao, timestamp) for icao in "AB" for timestamp in timestamps]
    messages += [message(icao, at("03-01 00:05:01")) for icao in "ABC"]
    snapshots = [
        snapshot(step, "ABC"[step % 3], timestamps[step], altitude=step)
        for step in range(5, 3_000, 200)
    ]
    tables = source_of(snapshots=snapshots, messages=messages).folder
    result_df = aircraft.message_state_lookup(spark, tables)
    assert_same_rows(result_df, run_sql(aircraft.MESSAGE_STATE_LOOKUP_SQL, tables))
    assert max(
        collect_sorted_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (1_500,)


@pytest.mark.parametrize("max_rows", [1, 4, 50_000])
def test_lookup_handles_duplicate_and_incomplete_rows_at_any_skew_threshold(
    spark, source_of, monkeypatch, max_rows
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", max_rows)
    seen_at = at("03-01 00:04:30")
    later = at("03-01 00:05:30")
    snapshots = [snapshot(1, "A", seen_at, altitude=900), snapshot(2, "a", seen_at)] * 2
    snapshots += [
        snapshot(3, "A", None, altitude=1),
        snapshot(4, None, seen_at),
        snapshot(5, "", seen_at),
    ]
    messages = [
        message("A", seen_at),
        message("a", seen_at),
        message("A", later),
        message("B", later),
    ]
    messages += [message(None, seen_at), message("", seen_at), message("A", None)]
    result_df = aircraft.message_state_lookup(
        spark, source_of(snapshots=snapshots, messages=messages).folder
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == [
        ("a", seen_at, 2, 2, None, 0),
        ("a", later, 1, 2, None, 60_000_000),
        ("b", later, 1, None, None, None),
    ]
