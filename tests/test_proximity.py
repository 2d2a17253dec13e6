"""Tests for close approach detection: shuffle count and consistent results on coarse and fine grid cells."""

from datetime import timedelta
from random import Random

import pytest

from airledger.analytics import proximity
from airledger.operators import joins
from airledger.plans import tracks
from tests.builders import at, collect_sorted_rows, snapshot
from tests.compare import assert_same_rows, run_sql

START = at("03-01 00:00")


def test_self_join_reuses_shuffle_exchange(spark, awkward, capsys):
    result = tracks.close_approaches(spark, awkward)
    assert result.collect()
    result.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("- Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("max_fixes", "max_hot_keys", "join_count"),
    [(2_000, 100, 1), (30, 100, 2), (30, 1, 1)],
)
def test_pairs_across_cell_corners_are_counted_once(
    spark, source_of, monkeypatch, capsys, max_fixes, max_hot_keys, join_count
):
    monkeypatch.setattr(proximity, "MAX_FIXES_PER_CELL", max_fixes)
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", max_hot_keys)
    rng, rows = Random(6), []
    for slot, aircraft_count in enumerate([400, 400, 25, 25, 25, 25]):
        for address in range(aircraft_count):
            position = {
                "lat": rng.uniform(-0.06, 0.06),
                "lon": rng.uniform(-0.06, 0.06) % 360 - 180,
                "altitude": rng.choice(
                    [14_999, 15_000, 15_001, 15_999, 16_000, 16_998, 16_999]
                ),
            }
            rows.append(
                snapshot(
                    len(rows),
                    f"{address:06X}",
                    START + timedelta(seconds=10 * slot),
                    **position,
                )
            )
    tables_dir = source_of(snapshots=rows).folder
    result = tracks.close_approaches(spark, tables_dir)
    result.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == join_count
    assert_same_rows(result, run_sql(tracks.CLOSE_APPROACHES_SQL, tables_dir))


def test_duplicate_and_incomplete_fixes_add_no_pairs(spark, source_of):
    position = {"lat": 0.0, "lon": 180.0, "altitude": 2**31 - 1}
    rows = [
        snapshot(1, "A", START, **position),
        snapshot(2, "a", START, **position),
        snapshot(3, "B", START, **position),
    ] * 2
    invalid_overrides = [
        {name: None} for name in ("icao", "captured_at", *position)
    ] + [{"icao": ""}, {"lat": float("nan")}]
    rows += [
        snapshot(i, "C", START, **position) | override
        for i, override in enumerate(invalid_overrides, start=4)
    ]
    result = tracks.close_approaches(spark, source_of(snapshots=rows).folder)
    assert collect_sorted_rows(result, *result.columns) == [(START, "a", "b", 0.0, 0)]
