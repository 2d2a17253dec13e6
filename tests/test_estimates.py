"""Test that approximate aggregations match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from airledger.plans import estimates, sql
from tests.builders import at, session, snapshot, write_tables
from tests.compare import run_sql


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with date gaps and too many distinct aircraft for the sketches to stay exact."""
    rng = Random(9)

    def random_timestamp():
        return at("03-01 00:00") + timedelta(
            days=rng.choice([0, 1, 6, 7, 20]), seconds=rng.uniform(0, 2000)
        )

    def random_address():
        return f"{rng.randrange(40_000) if rng.random() < 0.6 else int(rng.paretovariate(0.7)):06X}"

    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        snapshots=[
            snapshot(snapshot_id, random_address(), random_timestamp())
            for snapshot_id in range(150_000)
        ],
        messages=[
            {"icao": random_address(), "received_at": random_timestamp()}
            for _ in range(150_000)
        ],
        sessions=[
            session(1, at("03-01 00:00"), None),
            session(2, at("03-02 00:00"), at("03-02 00:01")),
        ],
    )


@pytest.fixture(params=["recorded", "awkward", "empty", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(estimates_df, query, tables, key):
    """Return (estimated, exact) row pairs matched by key, asserting that both sides have the same keys."""
    estimated_by_key = {row[key]: row for row in estimates_df.collect()}
    exact_by_key = {row[key]: row for row in run_sql(query, tables).to_pylist()}
    assert estimated_by_key.keys() == exact_by_key.keys()
    return [(estimated_by_key[value], exact_by_key[value]) for value in exact_by_key]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_aircraft_per_session(spark, tables):
    query = f"""SELECT id AS session_id, count(*) AS snapshots, count(DISTINCT hex) AS aircraft
        FROM adsb_sessions JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at")} GROUP BY id"""
    for row, exact in pair_with_exact_rows(
        estimates.approx_aircraft_per_session(spark, tables),
        query,
        tables,
        "session_id",
    ):
        assert (row.snapshots, row.aircraft_estimate) == (
            exact["snapshots"],
            approx_count(exact["aircraft"]),
        )


def test_daily_weekly_and_total_aircraft_after_rerun(spark, tables, tmp_path):
    query = f"""WITH seen AS (SELECT {sql.utc("captured_at")}::DATE AS seen_on, hex FROM {sql.SIGHTINGS})
        SELECT *, (SELECT count(DISTINCT hex) FROM seen WHERE seen_on BETWEEN utc_day - 6 AND utc_day) AS in_week,
            (SELECT count(DISTINCT hex) FROM seen WHERE seen_on <= utc_day) AS in_total
        FROM (SELECT seen_on AS utc_day, count(*) AS snapshots, count(DISTINCT hex) AS in_day FROM seen GROUP BY 1)"""
    estimates.approx_weekly_aircraft(spark, tables, output=str(tmp_path))
    estimates_df = estimates.approx_weekly_aircraft(spark, tables, output=str(tmp_path))
    for row, exact in pair_with_exact_rows(estimates_df, query, tables, "utc_day"):
        assert (row.snapshots, row.day_estimate) == (
            exact["snapshots"],
            approx_count(exact["in_day"]),
        )
        assert (row.week_estimate, row.total_estimate) == (
            approx_count(exact["in_week"]),
            approx_count(exact["in_total"]),
        )


def test_update_intervals(spark, tables):
    query = f"""SELECT {sql.utc("captured_at")}::DATE AS utc_day, list(pause ORDER BY pause) AS pauses
        FROM (SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY hex ORDER BY captured_at)
                AS pause
            FROM {sql.SIGHTINGS})
        WHERE pause BETWEEN 1 AND 900000000 GROUP BY 1"""
    for row, exact in pair_with_exact_rows(
        estimates.approx_update_intervals(spark, tables), query, tables, "utc_day"
    ):
        intervals = exact["pauses"]
        rank_tolerance = 0.002 * row.intervals + 1
        assert (
            row.intervals == len(intervals)
            and row.p50_micros <= row.p90_micros <= row.p99_micros
        )
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_micros"]
            first_rank = bisect_left(intervals, value) + 1
            last_rank = bisect_right(intervals, value)
            assert (
                first_rank <= last_rank
                and first_rank - rank_tolerance
                <= percentile * len(intervals) / 100
                <= last_rank + rank_tolerance
            )


def test_busiest_addresses(spark, tables):
    query = f"""SELECT {sql.utc("received_at")}::DATE AS utc_day, hex, count(*) AS messages,
        sum(count(*)) OVER (PARTITION BY utc_day)::BIGINT AS total FROM {sql.MESSAGE_SIGHTINGS} GROUP BY 1, 2"""
    estimated_by_key = {
        (row.utc_day, row.hex): row
        for row in estimates.approx_busiest_addresses(spark, tables).collect()
    }
    for exact in run_sql(query, tables).to_pylist():
        row = estimated_by_key.pop((exact["utc_day"], exact["hex"]), None)
        if row is None:
            assert exact["messages"] < 0.01 * exact["total"]
        else:
            assert (
                row.day_messages == exact["total"]
                and exact["messages"] >= 0.005 * exact["total"]
            )
            assert (
                abs(row.messages_estimate - exact["messages"]) <= 0.005 * exact["total"]
            )
    assert not estimated_by_key
