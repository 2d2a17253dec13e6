"""Evaluate the models on held-out data and on simulated traffic with known patterns."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.functions.times import timestamp_literal
from airledger.models.aircraft_types import (
    build_daily_examples,
    predict_types,
    train_and_predict_types,
)
from airledger.models.anomalies import score_visits
from airledger.models.flight_states import CENTROID_COLUMNS, FEATURE_SCALES
from airledger.models.message_volume import forecast_messages
from airledger.models.routes import discover_routes
from airledger.plans import models, sql
from airledger.plans.aircraft import AIRCRAFT_VISITS_SQL
from airledger.plans.defaults import PREDICT_FROM, RECORDING_START
from airledger.plans.exports import WRITE_SESSION_DOCUMENTS_SQL
from airledger.schemas import SNAPSHOTS
from airledger.sinks.tables import read_published
from airledger.sources.tables import ParquetFolderSource
from tests.builders import (
    at,
    read_documents,
    create_df,
    collect_sorted_rows,
    session,
    snapshot,
)
from tests.compare import assert_same_rows, run_sql
from tests.scenario import hexes

PLAUSIBLE_RANGE_FILTER = "altitude BETWEEN 0 AND 60000 AND speed BETWEEN 0 AND 1000 AND vertical_rate BETWEEN -10000 AND 10000"
LABELS_SQL = f"""SELECT hex, utc_day, first(label ORDER BY label IS NULL, uses DESC, label) AS label
    FROM (SELECT hex, {sql.utc("captured_at")}::DATE AS utc_day, nullif(type_code, '') AS label, count(*) AS uses
        FROM {sql.SIGHTINGS} WHERE {PLAUSIBLE_RANGE_FILTER} GROUP BY ALL) GROUP BY ALL"""


def flight(icao, lat, lon, course, *, knots=250.0, altitude=12_000, climb=0, rng=None):
    """Generate 40 consistent snapshots of a straight flight, 15 seconds apart, with slight random noise."""
    rng, rows = rng or Random(icao), []
    for step in range(40):
        distance_deg = knots / 60 * step * 15 / 3600
        lon_offset = (
            distance_deg * math.sin(math.radians(course)) / math.cos(math.radians(lat))
        )
        columns = {
            "lat": lat + distance_deg * math.cos(math.radians(course)),
            "lon": (lon + lon_offset + 180) % 360 - 180,
            "altitude": round(altitude + climb * step / 4 + rng.uniform(-20, 20)),
            "speed": knots + rng.uniform(-3, 3),
            "vertical_rate": climb,
        }
        rows.append(
            snapshot(
                0, icao, at("03-01 12:00") + timedelta(seconds=15 * step), **columns
            )
        )
    return rows


def create_snapshots_df(spark, flights):
    rows = [row for flight_rows in flights for row in flight_rows]
    return create_df(
        spark, SNAPSHOTS, [row | {"snapshot_id": i} for i, row in enumerate(rows)]
    )


def test_type_prediction_beats_majority_baseline_without_label_leakage(
    spark, recorded, tmp_path
):
    predictions_df = models.aircraft_type_prediction(spark, recorded)
    holdout_sql = f"SELECT * FROM ({LABELS_SQL}) WHERE utc_day >= '2026-03-11'"
    assert_same_rows(
        predictions_df.drop("predicted_type"), run_sql(holdout_sql, recorded)
    )

    train_labels = run_sql(
        f"SELECT label FROM ({LABELS_SQL}) WHERE utc_day < '2026-03-11' AND label IS NOT NULL",
        recorded,
    )
    label_counts = Counter(train_labels["label"].to_pylist())
    rows = predictions_df.collect()
    assert {row.predicted_type for row in rows} <= set(label_counts)
    accuracy = np.mean([row.predicted_type == row.label for row in rows if row.label])
    assert (
        accuracy
        > np.mean(
            [
                row.label == label_counts.most_common(1)[0][0]
                for row in rows
                if row.label
            ]
        )
        + 0.15
    )

    masked_label = F.when(
        F.col("captured_at") < timestamp_literal(PREDICT_FROM), F.col("type_code")
    ).otherwise("OTHER")
    masked_df = (
        ParquetFolderSource(spark, recorded)
        .snapshots()
        .withColumn("type_code", masked_label)
    )
    masked_predictions_df = train_and_predict_types(
        masked_df, PREDICT_FROM.date(), str(tmp_path)
    )
    assert_same_rows(masked_predictions_df.drop("label"), predictions_df.drop("label"))


@pytest.mark.parametrize("only_label", [None, "B738"])
def test_type_prediction_requires_at_least_one_label(spark, source_of, only_label):
    motion = {"altitude": 1000, "speed": 100.0, "vertical_rate": 0}
    rows = [
        snapshot(1, "A", at("03-10 23:59"), type_code=only_label) | motion,
        snapshot(2, "B", PREDICT_FROM) | motion,
    ]
    predictions_df = models.aircraft_type_prediction(
        spark, source_of(snapshots=rows).folder
    )
    assert collect_sorted_rows(predictions_df, "hex", "label", "predicted_type") == [
        ("b", None, only_label)
    ]


def test_prediction_uses_latest_complete_model_after_retraining(spark, tmp_path):
    motion = {"altitude": 1000, "speed": 100.0, "vertical_rate": 0}
    for label in ("C172", "B738"):
        rows = [
            snapshot(1, "A", at("03-10 23:59"), type_code=label) | motion,
            snapshot(2, "B", PREDICT_FROM) | motion,
        ]
        train_and_predict_types(
            create_df(spark, SNAPSHOTS, rows), PREDICT_FROM.date(), str(tmp_path)
        )
    (tmp_path / "model=3" / "forest").mkdir(parents=True)
    predictions_df = predict_types(
        build_daily_examples(create_df(spark, SNAPSHOTS, rows)), str(tmp_path)
    )
    assert collect_sorted_rows(predictions_df, "predicted_type") == [("B738",)] * 2


@pytest.mark.parametrize("dataset", ["recorded", "awkward"])
def test_flight_state_clusters_converge_and_are_compact(
    spark, request, tmp_path, dataset
):
    tables = request.getfixturevalue(dataset)
    clusters_df = models.flight_state_clusters(spark, tables, output=str(tmp_path))
    assert_same_rows(
        read_published(spark, str(tmp_path)), clusters_df.drop("snapshot_id").distinct()
    )
    states = clusters_df.orderBy("snapshot_id").toArrow().to_pandas()
    snapshots = run_sql(
        f"SELECT * FROM adsb_snapshots WHERE {PLAUSIBLE_RANGE_FILTER} ORDER BY snapshot_id",
        tables,
    ).to_pandas()
    assert list(states.snapshot_id) == list(snapshots.snapshot_id) and set(
        states.state_no
    ) == set(range(6))

    points = snapshots[list(FEATURE_SCALES)].to_numpy() / list(FEATURE_SCALES.values())
    centroids = states[list(CENTROID_COLUMNS)].to_numpy() / list(
        FEATURE_SCALES.values()
    )
    sq_distances = ((points - centroids) ** 2).sum(axis=1)
    assert np.allclose(
        sq_distances,
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1),
    )
    for member_indices in states.groupby("state_no").indices.values():
        assert (
            np.linalg.norm(
                points[member_indices].mean(axis=0) - centroids[member_indices[0]]
            )
            <= 0.1
        )
    assert sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize("altitudes", [[], [500, 500], [0, 0, 30_000, 100]])
def test_distinct_points_become_centroids_when_fewer_than_k(
    spark, source_of, altitudes
):
    rows = [
        snapshot(i, None, None, altitude=feet, speed=0.0, vertical_rate=0)
        for i, feet in enumerate(altitudes)
    ]
    clusters_df = models.flight_state_clusters(spark, source_of(snapshots=rows).folder)
    assert collect_sorted_rows(clusters_df, "snapshot_id", "centre_altitude") == list(
        enumerate(altitudes)
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, recorded):
    source = ParquetFolderSource(spark, recorded)
    forecast_end = PREDICT_FROM + timedelta(hours=72)
    forecast_df = models.message_forecast(spark, recorded)
    hourly_sql = f"""SELECT window_start AS hour_start, {sql.MESSAGES_IN_WINDOW} AS messages
        FROM (SELECT range AS window_start, range + INTERVAL 1 HOUR AS window_end
            FROM range(TIMESTAMPTZ '{RECORDING_START}', TIMESTAMPTZ '{forecast_end}', INTERVAL 1 HOUR)) ORDER BY 1"""
    counts = run_sql(hourly_sql, recorded)
    assert_same_rows(forecast_df.drop("expected_messages"), counts[-72:])
    actual, predicted = np.array(
        collect_sorted_rows(forecast_df, "messages", "expected_messages")
    ).T
    assert (
        np.abs(actual - predicted).mean()
        < np.abs(actual - counts["messages"][:-72].to_numpy().mean()).mean()
    )

    history_df = source.messages().where(
        F.col("received_at") < timestamp_literal(PREDICT_FROM)
    )
    history_only_forecast_df = forecast_messages(
        history_df, source.sessions(), RECORDING_START, PREDICT_FROM, forecast_end
    )
    assert_same_rows(
        history_only_forecast_df.drop("messages"), forecast_df.drop("messages")
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_forecast_is_bounded_on_sparse_data(spark, request, dataset):
    forecast = models.message_forecast(
        spark, request.getfixturevalue(dataset)
    ).collect()
    assert len(forecast) == 72 and all(
        0 <= row.expected_messages < 1000 for row in forecast
    )


def test_injected_anomalies_are_flagged_and_normal_visits_are_not(spark):
    # The spoofed and corrupted flights are synthetic test data.
    rng = Random(8)
    normal_flights = [
        flight(f"n{i}", 40, 179.5, rng.uniform(0, 360), knots=rng.uniform(200, 320))
        for i in range(60)
    ]
    normal_flights[0][20] |= {"lat": 10.0}
    normal_flights[1][5] |= {"speed": 4088.0}
    injectors = {
        "position_jumps": lambda step, row: {"lat": row["lat"] + 5 * (step % 2)},
        "speed_mismatch": lambda step, row: {"lat": 40.0, "lon": 0.0},
        "climb_mismatch": lambda step, row: {"vertical_rate": 6000},
        "impossible_values": lambda step, row: {"speed": 4088.0} if step % 2 else {},
    }
    anomalous_flights = [
        [row | inject(step, row) for step, row in enumerate(flight(name, 40, 0, 90))]
        for name, inject in injectors.items()
    ]
    scores_df = score_visits(
        create_snapshots_df(
            spark,
            [
                *normal_flights,
                *anomalous_flights,
                flight("unusual_speed", 40, 0, 90, knots=900.0),
            ],
        )
    )
    expected = [(name, name) for name in sorted([*injectors, "unusual_speed"])]
    assert (
        collect_sorted_rows(scores_df.where("hold_back"), "hex", "reason") == expected
    )


def test_short_visits_with_only_implausible_data_are_flagged(spark):
    # The corrupted snapshots are synthetic test data.
    jump_rows = [
        row | {"lat": 10.0 + 30 * step}
        for step, row in enumerate(flight("hopping", 40, 0, 90)[:3])
    ]
    out_of_range_rows = [
        flight("absurd", 40, 0, 90)[0]
        | {"lat": 400.0, "altitude": 999_999, "speed": 9999.0}
    ]
    glitch_rows = flight("glitch", 40, 0, 90)[:4]
    glitch_rows[1] |= {"speed": 4088.0}
    scores_df = score_visits(
        create_snapshots_df(
            spark,
            [jump_rows, out_of_range_rows, glitch_rows, flight("brief", 40, 0, 90)[:1]],
        )
    )
    expected = [("absurd", "impossible_values"), ("hopping", "position_jumps")]
    assert (
        collect_sorted_rows(scores_df.where("hold_back"), "hex", "reason") == expected
    )


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
def test_every_visit_gets_a_finite_score(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    scores = models.track_anomalies(spark, tables).toArrow()
    visit_columns = ["hex", "visit_no", "first_seen", "last_seen", "snapshots"]
    assert_same_rows(
        scores.select(visit_columns),
        run_sql(AIRCRAFT_VISITS_SQL, tables).select(visit_columns),
    )
    assert all(0 <= score < math.inf for score in scores["anomaly_score"].to_pylist())


def test_screened_export_excludes_anomalous_visit_but_keeps_later_visit(
    spark, source_of, export
):
    normal_rows = [
        row for i in range(12) for row in flight(f"OK{i:02d}", 40, -70, i * 30)
    ]
    spoofed_rows = [
        row | {"lat": row["lat"] + step % 2 * 5}
        for step, row in enumerate(flight("FAKE", 40, -70, 0))
    ]
    later_rows = [
        row | {"captured_at": row["captured_at"] + timedelta(hours=2)}
        for row in flight("FAKE", 40, -70, 0)
    ]
    rows = [
        row | {"snapshot_id": i}
        for i, row in enumerate(normal_rows + spoofed_rows + later_rows)
    ]
    sessions = [
        session(1, at("03-01 12:00"), at("03-01 13:00")),
        session(2, at("03-01 14:00"), at("03-01 15:00")),
    ]
    tables = source_of(snapshots=rows, sessions=sessions).folder

    report_df = models.screened_session_export(spark, tables, output=export.folder)
    assert collect_sorted_rows(report_df, "session_id", "aircraft", "held_back") == [
        (1, 12, 1),
        (2, 1, 0),
    ]
    assert [
        "fake" in hexes(document)
        for _, document in sorted(read_documents(export.folder).items())
    ] == [False, True]
    held_back_df = read_published(spark, export.table_folder("held_back"))
    assert collect_sorted_rows(held_back_df, "session_id", "hex", "reason") == [
        (1, "fake", "position_jumps")
    ]


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
def test_every_entry_is_either_exported_or_held_back(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    report_df = models.screened_session_export(spark, tables)
    unscreened_df = report_df.withColumn(
        "aircraft", report_df.aircraft + report_df.held_back
    ).drop("held_back")
    assert_same_rows(unscreened_df, run_sql(WRITE_SESSION_DOCUMENTS_SQL, tables))


def test_discovers_simulated_routes_and_their_paths(spark):
    rng = Random(6)
    route_params = {
        "departure": {
            "lat": 10.0,
            "lon": 179.7,
            "course": 90,
            "altitude": 0,
            "climb": 1500,
        },
        "approach": {
            "lat": 10.0,
            "lon": -179.6,
            "course": 270,
            "altitude": 15_000,
            "climb": -1500,
        },
        "level": {"lat": 9.7, "lon": 180.0, "course": 0},
    }
    flights = [
        flight(
            f"{kind}-{i}",
            **params
            | {axis: rng.gauss(params[axis], 0.015) for axis in ("lat", "lon")},
        )
        for kind, params in route_params.items()
        for i in range(12)
    ]
    flights[0][3] |= {"lat": 0.0, "lon": 0.0}
    del flights[1][10:20]
    outliers = [
        flight("stray-1", 10.4, 180, 180),
        flight("stray-2", 50, 8, 45),
        flight("parked", 10, 179.7, 0, knots=0),
    ]
    result = discover_routes(create_snapshots_df(spark, [*flights, *outliers]))

    routes = {route.kind: route for route in result.routes.collect()}
    assert result.routes.count() == 3
    assert collect_sorted_rows(result.members, "hex", "route_id") == sorted(
        (f"{kind}-{i}", routes[kind].route_id)
        for kind in route_params
        for i in range(12)
    )
    for kind, route in routes.items():
        first_quarter_midpoint = flight(kind, **route_params[kind])[4]
        assert route.typical_path[0].lat == pytest.approx(
            first_quarter_midpoint["lat"], abs=0.03
        )
        assert route.typical_path[0].lon % 360 == pytest.approx(
            first_quarter_midpoint["lon"] % 360, abs=0.03
        )
        assert (
            math.cos(math.radians(route.course - route_params[kind]["course"])) > 0.999
        )


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
def test_routes_meet_visit_count_and_spread_thresholds(spark, request, dataset):
    routes = models.route_discovery(spark, request.getfixturevalue(dataset)).collect()
    assert routes or dataset != "recorded"
    assert len({route.route_id for route in routes}) == len(routes)
    assert all(route.visits >= 3 and route.spread_km <= 15 for route in routes)
