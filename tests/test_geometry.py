"""Test track simplification, close approaches and hotspots against reference results."""

import math
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest

from airledger.analytics.simplification import simplify_tracks
from airledger.functions.times import HOUR
from airledger.plans import sql, tracks, traffic
from airledger.sinks.tables import read_published
from tests.builders import at, collect_sorted_rows, snapshot
from tests.compare import assert_same_rows, run_sql


def reference_douglas_peucker(track, start_idx, end_idx):
    """Return the indices of the fixes that recursive Douglas-Peucker retains strictly between two endpoints."""

    def compute_error(idx):
        a = track[start_idx]
        fix = track[idx]
        b = track[end_idx]
        time_fraction = (fix["micros"] - a["micros"]) / (b["micros"] - a["micros"])
        lat_error, lon_error = (
            fix[axis] - (a[axis] + (b[axis] - a[axis]) * time_fraction)
            for axis in ("lat", "lon")
        )
        return math.sqrt(lat_error * lat_error + lon_error * lon_error)

    split_idx = max(range(start_idx + 1, end_idx), key=compute_error, default=None)
    if split_idx is None or compute_error(split_idx) <= 0.005:
        return []
    return [
        *reference_douglas_peucker(track, start_idx, split_idx),
        split_idx,
        *reference_douglas_peucker(track, split_idx, end_idx),
    ]


def reference_simplified_tracks(tables):
    fixes = run_sql(
        f"SELECT *, epoch_us(captured_at) AS micros FROM {sql.DISTINCT_FIXES} ORDER BY hex, micros",
        tables,
    )
    result = []
    for _, group in groupby(
        fixes.to_pylist(), key=lambda fix: (fix["hex"], fix["micros"] // HOUR)
    ):
        track = list(group)
        retained_indices = sorted(
            {0, *reference_douglas_peucker(track, 0, len(track) - 1), len(track) - 1}
        )
        result += [
            (track[b]["snapshot_id"], track[b]["captured_at"], b - a - 1)
            for a, b in pairwise([-1, *retained_indices])
        ]
    return sorted(result)


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
def test_simplification_matches_recursive_douglas_peucker(
    spark, spark_options, request, dataset
):
    spark_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    tables = request.getfixturevalue(dataset)
    simplified_df = tracks.track_simplification(spark, tables)
    assert collect_sorted_rows(
        simplified_df, "snapshot_id", "captured_at", "dropped_before"
    ) == reference_simplified_tracks(tables)


def test_splitting_oversized_tracks_preserves_simplification_result(source_of):
    shapes = {
        "straight": lambda step: (step * 0.001, 5.0),
        "curved": lambda step: (math.sin(step / 40) * 0.2, step * 0.002),
        "plateau": lambda step: (0.5 if 100 <= step < 200 else 0.0, 0.0),
    }
    rows = [
        snapshot(
            1000 * track_idx + step,
            name,
            at("03-01 00:00") + timedelta(seconds=step),
            lat=lat,
            lon=lon,
        )
        for track_idx, (name, shape) in enumerate(shapes.items())
        for step, (lat, lon) in enumerate(map(shape, range(300)))
    ]
    source = source_of(
        snapshots=[*rows, snapshot(-1, "alone", at("03-01 00:00"), lat=1.0, lon=1.0)]
    )
    simplified_df = simplify_tracks(source.snapshots(), max_fixes_in_task=80)
    assert collect_sorted_rows(
        simplified_df, "snapshot_id", "captured_at", "dropped_before"
    ) == reference_simplified_tracks(source.folder)


def test_published_tracks_contain_all_points_in_order(spark, awkward, tmp_path):
    tracks.session_tracks(spark, awkward, output=str(tmp_path))
    query = f"""SELECT session_id, hex, captured_at, lat, lon, altitude,
            row_number() OVER (PARTITION BY session_id, hex ORDER BY captured_at) AS point_no
        FROM {sql.ENDED_WINDOWS} JOIN {sql.DISTINCT_FIXES} ON {sql.in_window("captured_at")}"""
    expected = run_sql(query, awkward)
    assert_same_rows(
        read_published(spark, str(tmp_path)).select(*expected.column_names), expected
    )


def test_detects_close_approaches_at_equator_antimeridian_and_poles(spark, source_of):
    rng, rows = Random(4), []
    clusters = [
        (0, 0, 0.1),
        (60, 180, 0.2),
        (-88, -180, 3),
        (89.8, 0, 30),
        (90, 0, 180),
        (-90, 0, 180),
    ]
    for lat, lon, lon_spread in clusters:
        for _ in range(250):
            position = {
                "lat": max(-90.0, min(90.0, lat + rng.uniform(-0.12, 0.12))),
                "lon": (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
                "altitude": rng.randrange(500, 4001, 250),
            }
            rows.append(
                snapshot(len(rows), f"{len(rows):06X}", at("03-01 00:00"), **position)
            )
    tables = source_of(snapshots=rows).folder
    expected = run_sql(tracks.CLOSE_APPROACHES_SQL, tables)
    assert expected.num_rows > 5000
    assert_same_rows(tracks.close_approaches(spark, tables), expected)


def test_hotspot_connects_cells_diagonally_and_across_antimeridian(spark, source_of):
    positions = [
        (-0.01, 179.8),
        (0.01, 179.9),
        (0.13, 180.0),
        (0.13, -179.8),
        (0.13, -179.55),
    ]
    rows = [
        snapshot(
            3 * position_idx + aircraft_idx,
            f"AAA00{aircraft_idx}",
            at("03-01 00:00"),
            lat=lat,
            lon=lon,
            altitude=10_000,
        )
        for position_idx, (lat, lon) in enumerate(positions)
        for aircraft_idx in range(3)
    ]
    regions_df = traffic.traffic_hotspots(spark, source_of(snapshots=rows).folder)
    assert collect_sorted_rows(
        regions_df, "cell_lon", "region_lat", "region_lon", "region_cells"
    ) == [
        (-1440, -1, 1438, 4),
        (-1439, -1, 1438, 4),
        (-1437, 1, -1437, 1),
        (1438, -1, 1438, 4),
        (1439, -1, 1438, 4),
    ]
