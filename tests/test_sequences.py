"""Tests that operators which process groups in slices match a single pass over each full group."""

from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest

from airledger.functions.times import MINUTE, time_slot
from airledger.operators.components import connected_components
from airledger.operators.observations import filter_sightings
from airledger.operators.runs import find_value_runs
from airledger.operators.sequences import add_running_total, with_previous_row
from airledger.schemas import SNAPSHOTS
from tests.builders import at, create_df, collect_sorted_rows, snapshot

ORDER = ["captured_at", "snapshot_id"]


@pytest.fixture(scope="module")
def history(spark):
    """Return sightings with many timestamp ties and long gaps, as a DataFrame and as a sorted list per aircraft."""
    rng = Random(3)
    minute_offsets = [0, 0, 0, 0, 1, 14, 15, 16, 29, 30, 45, 200, 201, 5000]
    rows = [
        snapshot(
            snapshot_id,
            rng.choice(["A", "A", "B", "C"]),
            at("03-01 00:00") + timedelta(minutes=rng.choice(minute_offsets)),
            squawk=rng.choice(["1200"] * 5 + ["7700"]),
            altitude=rng.randrange(-5, 50),
        )
        for snapshot_id in rng.sample(range(-200, 400), 400)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row["icao"], row["captured_at"], row["snapshot_id"])
    )
    groups = [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["icao"])
    ]
    return filter_sightings(create_df(spark, SNAPSHOTS, rows)), groups


def test_previous_row_and_row_number_carry_across_slices_and_gaps(history):
    df, groups = history
    result = with_previous_row(df.select("hex", *ORDER), keys=["hex"], order=ORDER)
    expected = [
        (row["snapshot_id"], previous_row.get("snapshot_id"), row_number)
        for group in groups
        for row_number, (previous_row, row) in enumerate(
            pairwise([{}, *group]), start=1
        )
    ]
    result = result.withColumn("previous_id", result.previous.snapshot_id)
    assert collect_sorted_rows(result, "snapshot_id", "previous_id", "place") == sorted(
        expected
    )


def test_running_totals_carry_across_slices(history):
    df, groups = history
    minute_slot = time_slot("captured_at", MINUTE)
    result = add_running_total(
        df, "total", df.altitude, keys=["hex"], order=ORDER, slice_no=minute_slot
    )
    expected = [
        (row["snapshot_id"], total)
        for group in groups
        for row, total in zip(group, accumulate(row["altitude"] for row in group))
    ]
    assert collect_sorted_rows(result, "snapshot_id", "total") == sorted(expected)


@pytest.mark.parametrize("max_minutes", [None, 15])
@pytest.mark.parametrize("max_rows_in_task", [30, 1000])
def test_value_runs_are_independent_of_partitioning(
    history, max_minutes, max_rows_in_task
):
    df, groups = history
    max_gap = timedelta(minutes=max_minutes or 10**6)
    expected = []
    for group in groups:
        runs = [[group[0]]]
        for previous_row, row in pairwise(group):
            if (
                row["squawk"] != previous_row["squawk"]
                or row["captured_at"] - previous_row["captured_at"] > max_gap
            ):
                runs.append([])
            runs[-1].append(row)
        for run_no, (run, next_run) in enumerate(pairwise([*runs, [{}]]), start=1):
            next_id = next_run[0].get("snapshot_id")
            expected.append(
                (
                    run[0]["snapshot_id"],
                    run_no,
                    len(run),
                    run[-1]["captured_at"],
                    next_id,
                )
            )
    result = find_value_runs(
        df, "squawk", max_minutes and max_minutes * MINUTE, max_rows_in_task
    )
    result = result.withColumn("next_id", result.next.snapshot_id)
    assert collect_sorted_rows(
        result, "first.snapshot_id", "run_no", "snapshots", "last_seen", "next_id"
    ) == sorted(expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = Random(5)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges_by_root = {
        0: list(pairwise(range(300))),
        1000: list(pairwise(shuffled_nodes)),
        2000: [(2500, neighbor) for neighbor in range(2000, 2200)],
        3000: [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)],
        4000: [(4000, 4000)],
        10_000: list(pairwise(range(10_000, 50_000))),
    }
    edges_df = spark.createDataFrame(
        [edge for edges in edges_by_root.values() for edge in edges], "a long, b long"
    )
    expected = {
        (node, root)
        for root, edges in edges_by_root.items()
        for edge in edges
        for node in edge
        if node != root
    }
    assert collect_sorted_rows(
        connected_components(edges_df), "node", "root"
    ) == sorted(expected)
