"""Tests for time windows, local day boundaries and document names."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, epoch_micros, timestamp_literal
from airledger.operators import joins
from airledger.operators.calendar import (
    add_day_bounds,
    build_local_days,
    join_overlapping_sessions,
)
from airledger.operators.naming import document_names
from airledger.operators.observations import filter_recent
from airledger.operators.sessions import get_current_session
from airledger.operators.windows import TimeWindows
from airledger.schemas import SESSIONS, SNAPSHOTS
from tests.builders import at, create_df, collect_sorted_rows, session, snapshot

EXTREME_TIMESTAMPS = [
    None,
    epoch_micros(datetime(1900, 1, 1)),
    epoch_micros(datetime(9999, 1, 1)),
]
timestamp_strategy = st.sampled_from(
    [
        hours * HOUR + offset_micros
        for hours in range(-3, 9)
        for offset_micros in (0, 0, 1)
    ]
    + EXTREME_TIMESTAMPS
)
intervals = st.lists(
    st.tuples(timestamp_strategy, timestamp_strategy), min_size=8, max_size=30
)


def create_timestamped_df(spark, rows, id_col, *timestamp_cols):
    indexed_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)],
        ", ".join(f"{name} long" for name in (id_col, *timestamp_cols)),
    )
    return indexed_df.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_ROWS])
@given(bounds=intervals, points=st.lists(timestamp_strategy, min_size=20, max_size=40))
def test_assign_joins_rows_to_all_containing_windows(
    spark, monkeypatch, broadcast_limit, bounds, points
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    windows = TimeWindows(
        create_timestamped_df(spark, bounds, "window", "window_start", "window_end"),
        ["window"],
    )
    joined_df = windows.assign(
        create_timestamped_df(spark, zip(points), "point", "time"), "time"
    )
    assert collect_sorted_rows(joined_df, "window", "point") == [
        (window_id, point_id)
        for window_id, (start, end) in enumerate(bounds)
        for point_id, timestamp in enumerate(points)
        if None not in (start, timestamp)
        and start <= timestamp
        and (end is None or timestamp < end)
    ]


@given(sessions=intervals, days=intervals)
def test_join_overlapping_sessions_handles_inverted_intervals(spark, sessions, days):
    days = [day for day in days if None not in day]
    joined_df = join_overlapping_sessions(
        create_timestamped_df(spark, sessions, "id", "started_at", "ended_at"),
        create_timestamped_df(spark, days, "day", "day_start", "day_end"),
    )
    assert collect_sorted_rows(joined_df, "day", "session_id") == [
        (day_id, session_id)
        for day_id, (day_start, day_end) in enumerate(days)
        for session_id, (start, end) in enumerate(sessions)
        if start is not None and start < day_end and (end is None or end > day_start)
    ]


@pytest.mark.parametrize(
    ("day", "zone", "start", "end"),
    [
        (date(2026, 3, 8), "America/New_York", "03-08 05:00", "03-09 04:00"),
        (date(2026, 11, 1), "America/New_York", "11-01 04:00", "11-02 05:00"),
        (date(2026, 3, 8), "America/Havana", "03-08 05:00", "03-09 04:00"),
        (date(2026, 11, 1), "America/Havana", "11-01 04:00", "11-02 05:00"),
        (date(2026, 12, 1), "Asia/Kathmandu", "11-30 18:15", "12-01 12:00"),
    ],
)
def test_day_bounds_are_local_midnights_with_end_capped_at_now(
    spark, day, zone, start, end
):
    day_bounds_df = add_day_bounds(
        build_local_days(spark, day, day, [zone]), timestamp_literal(at("12-01 12:00"))
    )
    assert collect_sorted_rows(day_bounds_df, "day_start", "day_end") == [
        (at(start), at(end))
    ]


def test_document_names_include_local_time_and_iana_abbreviation(spark):
    sessions_df = create_df(
        spark, SESSIONS, [session(1, at("05-11 02:19:33.999999"), None)]
    )
    names_df = document_names(
        sessions_df, "sky", ["America/New_York", "America/Sao_Paulo", "Asia/Dubai"]
    )
    assert collect_sorted_rows(names_df, "live_name", "replay_name") == [
        ("sky_20260510_221933EDT.json", "sky_replay_20260510_221933EDT.json"),
        ("sky_20260510_231933-03.json", "sky_replay_20260510_231933-03.json"),
        ("sky_20260511_061933+04.json", "sky_replay_20260511_061933+04.json"),
    ]


def test_document_names_ignore_dst_gap_in_spark_session_timezone(spark):
    names_df = document_names(
        create_df(spark, SESSIONS, [session(1, at("03-08 02:30"), None)]),
        "sky",
        ["UTC"],
    )
    assert collect_sorted_rows(names_df, "live_name") == [
        ("sky_20260308_023000UTC.json",)
    ]


def test_get_current_session_returns_latest_active_session(spark):
    now = at("05-09 12:00")
    rows = [
        session(9, at("05-09 10:00"), None),
        session(2, now, None),
        session(3, now, None),
        session(4, now, now),
    ]
    assert collect_sorted_rows(
        get_current_session(create_df(spark, SESSIONS, rows), now), "id"
    ) == [(3,)]


def test_filter_recent_includes_cutoff_and_future_timestamps(spark):
    timestamps = [
        at("05-09 11:58:59.999999"),
        at("05-09 11:59"),
        at("06-01 00:00"),
        None,
    ]
    snapshots_df = create_df(
        spark,
        SNAPSHOTS,
        [
            snapshot(snapshot_id, "ABC123", timestamp)
            for snapshot_id, timestamp in enumerate(timestamps)
        ],
    )
    assert collect_sorted_rows(
        filter_recent(snapshots_df, at("05-09 12:00"), 60), "snapshot_id"
    ) == [(1,), (2,)]
