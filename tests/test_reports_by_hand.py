"""Tests for every report, using small boundary-case inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from airledger.plans import catalog
from tests.builders import at, collect_sorted_rows, session, snapshot

QUERIES = catalog()
SECOND = 10**6
MINUTE = 60 * 10**6
HOUR = 3600 * 10**6
KM_PER_DEGREE = 6371 * math.pi / 180


def t(time):
    """Return the timestamp for the given time on the default test date."""
    return at(f"03-02 {time}")


def message(icao, received_at):
    return {"icao": icao, "received_at": received_at}


def polls_at(*times):
    return [
        {"tick_id": tick_id, "polled_at": t(time)}
        for tick_id, time in enumerate(times, start=1)
    ]


def position_snapshot(snapshot_id, icao, time, lat=0.0, lon=0.0, **columns):
    return snapshot(snapshot_id, icao, t(time), lat=lat, lon=lon, **columns)


def approx_km(degrees):
    return pytest.approx(degrees * KM_PER_DEGREE)


@pytest.fixture
def run(spark, source_of):
    """Provide a function that runs a named query on the given tables and returns all rows as sorted tuples."""

    def run_query(name, **tables):
        result = QUERIES[name](spark, source_of(**tables).folder)
        return collect_sorted_rows(result, *result.columns)

    return run_query


def test_aircraft_logbook(run):
    rows = [
        snapshot(1, "A", t("10:00"), callsign="ZZ", altitude=-5),
        snapshot(2, "a", t("11:00"), callsign="　YY "),
        snapshot(3, "A", at("03-03 00:00"), callsign=" "),
        snapshot(4, "B", t("11:00")),
        snapshot(5, "B", None),
        snapshot(6, "", t("10:30")),
    ]
    sessions = [
        session(1, t("10:00"), t("11:00")),
        session(2, t("12:00"), None),
        session(3, None, None),
    ]
    assert run("aircraft_logbook", snapshots=rows, sessions=sessions) == [
        ("a", t("10:00"), at("03-03 00:00"), 3, 2, 2, -5, "YY"),
        ("b", t("11:00"), t("11:00"), 1, 1, 0, None, None),
    ]


def test_new_aircraft_per_session(run):
    sightings = [
        ("A", "10:00"),
        ("B", "10:59"),
        ("a", "11:00"),
        ("C", "11:30"),
        ("B", "13:00"),
    ]
    rows = [snapshot(i, icao, t(time)) for i, (icao, time) in enumerate(sightings)]
    sessions = [
        session(hour, t(f"{hour}:00"), t(f"{hour + 1}:00")) for hour in (10, 11, 12, 13)
    ]
    expected = [
        (10, 2, 2, 0, 0, 2),
        (11, 2, 1, 1, 1, 3),
        (12, 0, 0, 0, 2, 3),
        (13, 1, 0, 0, 0, 3),
    ]
    assert (
        run("new_aircraft_per_session", snapshots=rows, sessions=sessions) == expected
    )


def test_last_known_fields(run):
    rows = [
        position_snapshot(
            1, "A", "10:00", 1.0, 2.0, callsign=" OLD ", squawk="1200", altitude=900
        ),
        snapshot(2, "A", t("10:30"), callsign=" ", squawk="", altitude=500, lat=3.0),
        snapshot(3, "A", t("10:30"), altitude=0, snapshot='{"callsign": "JSON"}'),
        position_snapshot(4, "A", "11:00", callsign="LATE"),
    ]
    result = run(
        "last_known_fields",
        snapshots=rows,
        sessions=[session(1, t("10:00"), t("11:00"))],
    )
    assert result == [(1, "a", t("10:30"), "OLD", "1200", 0, 1.0, 2.0, HOUR)]


def test_aircraft_visits(run):
    rows = [
        position_snapshot(1, "A", "10:00", altitude=5),
        position_snapshot(2, "a", "10:15", altitude=0),
        position_snapshot(3, "A", "10:30:00.000001"),
    ]
    assert run("aircraft_visits", snapshots=rows) == [
        ("a", 1, t("10:00"), t("10:15"), 2, 0, 5, None),
        (
            "a",
            2,
            t("10:30:00.000001"),
            t("10:30:00.000001"),
            1,
            None,
            None,
            900 * SECOND + 1,
        ),
    ]


def test_emergency_episodes(run):
    squawks = [
        ("10:00", "7700"),
        ("10:05", ""),
        ("10:15", "7700"),
        ("10:15", "7600"),
        ("10:30:01", "7600"),
    ]
    rows = [
        position_snapshot(i, "A", time, squawk=code)
        for i, (time, code) in enumerate([*squawks, ("10:45:01", "1200")])
    ]
    assert run("emergency_episodes", snapshots=rows) == [
        (0, "a", "7700", t("10:00"), t("10:15"), 2, "7600"),
        (3, "a", "7600", t("10:15"), t("10:15"), 1, None),
        (4, "a", "7600", t("10:30:01"), t("10:30:01"), 1, "1200"),
    ]


def test_message_state_lookup(run):
    rows = [
        position_snapshot(2, "A", "10:04:30", altitude=20),
        position_snapshot(1, "A", "10:04:30", altitude=10),
    ]
    times = ["10:04:29", "10:04:30", "10:04:30", "10:05:30", "10:05:30.000001"]
    assert run(
        "message_state_lookup",
        snapshots=rows,
        messages=[message("a", t(time)) for time in times],
    ) == [
        ("a", t("10:04:29"), 1, None, None, None),
        ("a", t("10:04:30"), 2, 2, 20, 0),
        ("a", t("10:05:30"), 1, 2, 20, MINUTE),
        ("a", t("10:05:30.000001"), 1, None, None, None),
    ]


def test_traffic_rollup(run):
    rows = [
        position_snapshot(1, "A", "10:59:59"),
        snapshot(2, "a", t("11:00"), lat=1.0),
        position_snapshot(3, "", "11:00"),
        snapshot(4, "B", None),
    ]
    assert run(
        "traffic_rollup",
        snapshots=rows,
        messages=[message(None, at("03-03 00:00")), message("A", None)],
    ) == [
        ("all", "all", 3, 1, 1, 1),
        ("day", "2026-03-02", 3, 0, 1, 1),
        ("day", "2026-03-03", 0, 1, 0, 0),
        ("hour", "2026-03-02 10", 1, 0, 1, 1),
        ("hour", "2026-03-02 11", 2, 0, 1, 0),
        ("hour", "2026-03-03 00", 0, 1, 0, 0),
    ]


def test_top_types_per_day(run):
    end_of_day = at("03-09 03:59:59")
    codes = ["Z", "Z", "a", "B", "C", "D", "E", "F"]
    rows = [
        snapshot(i, f"A{i}", end_of_day, type_code=code) for i, code in enumerate(codes)
    ]
    rows += [
        snapshot(-1, "A0", end_of_day, type_code="OLD"),
        snapshot(8, "A1", end_of_day, type_code=""),
    ]
    rows.append(snapshot(9, "A0", at("03-09 04:00"), type_code="NEXT"))
    assert run("top_types_per_day", snapshots=rows) == [
        (date(2026, 3, 8), 1, "Z", 2, 0.25),
        *[
            (date(2026, 3, 8), rank, code, 1, 0.125)
            for rank, code in enumerate("BCDE", start=2)
        ],
        (date(2026, 3, 9), 1, "NEXT", 1, 1.0),
    ]


def test_coverage_grid(run):
    rows = [
        position_snapshot(1, "A", "10:00", altitude=7),
        position_snapshot(2, "a", "11:00", 0.249, 0.249),
        position_snapshot(3, "A", "10:00", -0.01, 0.25),
    ]
    rows += [
        position_snapshot(4, "B", "10:00", 90.0, -180.0),
        position_snapshot(5, "B", "10:00", 90.1),
    ]
    assert run("coverage_grid", snapshots=rows) == [
        (-1, 1, 1, 1, None, t("10:00")),
        (0, 0, 2, 1, 7, t("11:00")),
        (360, -720, 1, 1, None, t("10:00")),
    ]


def test_position_jumps(run):
    rows = [
        position_snapshot(1, "A", "10:04:00", lon=179.96),
        position_snapshot(2, "A", "10:04:01", lon=-179.96),
        position_snapshot(3, "A", "10:05:01", 50.0),
        position_snapshot(4, "A", "10:05:01", lon=-178.96),
        position_snapshot(5, "A", "10:09:01", lon=-177.96),
    ]
    assert run("position_jumps", snapshots=rows) == [
        (4, "a", 2, approx_km(1), approx_km(60))
    ]


def test_takeoffs_and_landings(run):
    altitudes = [
        ("10:00", 0),
        ("10:01", None),
        ("10:15", 3000),
        ("10:16", -10),
        ("10:17", 3001),
        ("10:18", 0),
    ]
    rows = [
        position_snapshot(i, "A", time, altitude=feet)
        for i, (time, feet) in enumerate([*altitudes, ("10:33:01", 50)])
    ]
    expected = [
        ("a", "landing", 3, t("10:16"), 0.0, 0.0),
        ("a", "takeoff", 0, t("10:00"), 0.0, 0.0),
    ]
    assert run("takeoffs_and_landings", snapshots=rows) == expected


def test_session_tracks(run):
    rows = [
        position_snapshot(9, "A", "10:00"),
        position_snapshot(1, "A", "10:30", 40.0),
        position_snapshot(2, "A", "10:30", 2.0),
        position_snapshot(3, "A", "11:00", 1.0),
    ]
    sessions = [
        session(1, t("10:00"), t("12:00")),
        session(2, t("10:30"), t("11:00")),
        session(3, t("10:00"), None),
    ]
    expected = [(1, "a", 3, 9, 3, approx_km(3)), (2, "a", 1, 2, 2, 0.0)]
    assert run("session_tracks", snapshots=rows, sessions=sessions) == expected


def test_track_resampling(run):
    rows = [
        position_snapshot(1, "A", "10:04:50", 0.0, 179.5, altitude=100),
        position_snapshot(2, "A", "10:05:10", 2.0, -178.5, altitude=101),
    ]
    rows += [
        position_snapshot(3, "A", "10:06:10.000001"),
        position_snapshot(4, "B", "10:00:05"),
        position_snapshot(5, "B", "10:01:05", altitude=5),
    ]
    assert run("track_resampling", snapshots=rows) == [
        ("a", t("10:04:50"), False, 0.0, 179.5, 100.0),
        ("a", t("10:05:00"), True, 1.0, -179.5, 100.5),
        ("a", t("10:05:10"), False, 2.0, -178.5, 101.0),
        *[
            ("b", t(f"10:0{step // 6}:{step % 6}0"), True, 0.0, 0.0, None)
            for step in range(1, 7)
        ],
    ]


def test_close_approaches(run):
    rows = [
        position_snapshot(1, "A", "10:00:00", lon=179.99, altitude=1000),
        position_snapshot(2, "B", "10:00:01", lon=170.0, altitude=1999),
        position_snapshot(3, "B", "10:00:09.999999", lon=-179.99, altitude=1999),
        position_snapshot(4, "LOW", "10:00:00", lon=179.99, altitude=999),
        position_snapshot(5, "HIGH", "10:00:00", lon=179.99, altitude=2999),
        position_snapshot(6, "LATE", "10:00:10", lon=179.99, altitude=1000),
        position_snapshot(7, "FAR", "10:00:00", lon=179.945, altitude=1000),
    ]
    assert run("close_approaches", snapshots=rows) == [
        (t("10:00"), "a", "b", approx_km(0.02), 999)
    ]


def test_unexported_snapshots(run):
    sessions = [
        session(1, t("10:00"), t("11:00")),
        session(2, t("10:00"), t("11:00")),
        session(3, t("13:00"), None),
    ]
    sessions.append(session(4, t("12:00"), t("12:00")))
    rows = [snapshot(hour, None, t(f"{hour:02d}:00")) for hour in (9, 10, 11, 13)] + [
        snapshot(0, "A", None)
    ]
    expected = [(9, None, t("09:00"), None, 2), (11, None, t("11:00"), 2, 3)]
    assert run("unexported_snapshots", snapshots=rows, sessions=sessions) == expected


def test_session_overlaps(run):
    sessions = [
        session(2, t("10:00"), t("12:00")),
        session(1, t("11:00"), None),
        session(3, t("09:00"), t("10:00")),
    ]
    sessions += [
        session(4, t("11:30"), t("11:30")),
        session(5, at("03-14 17:00"), None),
    ]
    rows = [snapshot(hour, None, t(f"{hour}:00")) for hour in (10, 11, 12)]
    assert run(
        "session_overlaps",
        sessions=sessions,
        snapshots=rows,
        messages=[message(None, t("11:59"))] * 2,
    ) == [
        (1, 2, t("11:00"), t("12:00"), 1, 2),
        (1, 5, at("03-14 17:00"), at("03-14 18:00"), 0, 0),
    ]


def test_recording_coverage(run):
    intervals = [
        ("03-08 04:00", "03-08 06:00"),
        ("03-08 06:00", "03-08 08:00"),
        ("03-08 07:00", "03-08 07:30"),
    ]
    intervals += [("03-08 12:00", "03-08 12:00"), ("03-09 02:00", "03-09 03:00")]
    sessions = [
        session(i, at(start), at(end)) for i, (start, end) in enumerate(intervals)
    ]
    messages = [
        message(None, at(time))
        for time in ("03-08 05:00", "03-08 08:00", "03-09 04:00")
    ]
    daily_coverage = run("recording_coverage", sessions=sessions, messages=messages)
    assert daily_coverage[6:9] + daily_coverage[13:] == [
        (date(2026, 3, 7), 24 * HOUR, HOUR, 1, 23 * HOUR, 0, 0),
        (date(2026, 3, 8), 23 * HOUR, 4 * HOUR, 2, 18 * HOUR, 2, 1),
        (date(2026, 3, 9), 24 * HOUR, 0, 1, 24 * HOUR, 1, 1),
        (date(2026, 3, 14), 14 * HOUR, 0, 1, 14 * HOUR, 0, 0),
    ]


def test_missed_sessions(run):
    sessions = [
        session(1, t("10:00"), t("11:00")),
        session(2, t("10:00"), t("10:01")),
        session(3, None, None),
    ]
    sessions += [session(4, t("11:30"), t("12:00")), session(5, t("10:00"), t("09:00"))]
    rows = [
        position_snapshot(1, "A", "10:00"),
        position_snapshot(2, "a", "10:30"),
        position_snapshot(3, None, "10:30"),
        position_snapshot(4, "B", "12:00"),
    ]
    result = run(
        "missed_sessions",
        sessions=sessions,
        snapshots=rows,
        polls=polls_at("10:00", "12:00"),
    )
    assert result == [(1, "shadowed", 3, 1), (4, "unpolled", 0, 0), (5, "empty", 0, 0)]


def test_finalization_drift(run):
    sessions = [session(1, t("10:00"), t("12:00")), session(2, t("11:00"), t("13:00"))]
    sightings = [
        ("A", "10:00"),
        ("B", "10:30"),
        ("B", "11:00"),
        ("C", "11:30"),
        ("C", "13:00"),
        ("D", "13:29"),
    ]
    rows = [
        snapshot(i, icao, t(time))
        for i, (icao, time) in enumerate([*sightings, ("E", "13:30")])
    ]
    result = run(
        "finalization_drift",
        sessions=sessions,
        snapshots=rows,
        polls=polls_at("10:00", "11:00", "13:30"),
    )
    assert result == [(1, t("11:00"), 0, 1, 1, 1), (2, t("13:30"), 1, 0, 1, 1)]


def test_reception_outages(run):
    sessions = [session(1, t("10:00"), t("10:12")), session(2, t("11:00"), t("11:05"))]
    sessions.append(session(3, at("03-14 17:54"), None))
    messages = [
        message(None, t(time)) for time in ("10:05", "10:05", "10:10:00.000001")
    ]
    assert run("reception_outages", sessions=sessions, messages=messages) == [
        (1, t("10:05"), t("10:10:00.000001"), 300 * SECOND + 1),
        (3, at("03-14 17:54"), at("03-14 18:00"), 6 * MINUTE),
    ]


def test_undecoded_addresses(run):
    received_messages = [
        ("A", "10:00"),
        ("B", "10:00"),
        ("b", "10:30"),
        ("C", "10:59"),
        ("D", "11:00"),
        ("", "10:30"),
    ]
    tables = {
        "snapshots": [
            position_snapshot(1, "a", "10:59"),
            position_snapshot(2, "B", "11:00"),
            snapshot(3, "C", None),
        ]
    }
    tables |= {"messages": [message(icao, t(time)) for icao, time in received_messages]}
    assert run(
        "undecoded_addresses", sessions=[session(1, t("10:00"), t("11:00"))], **tables
    ) == [
        (1, "b", 2, t("10:00"), t("10:30"), True),
        (1, "c", 1, t("10:59"), t("10:59"), False),
    ]


def test_fallback_usage(run):
    rows = [
        snapshot(
            1,
            "",
            None,
            callsign=" ",
            altitude=0,
            snapshot='{"icao": "A", "callsign": "X", "squawk": 0}',
        ),
        snapshot(
            2,
            None,
            None,
            snapshot='{"altitude": "12.5", "squawk": "0", "speed": "fast"}',
        ),
        snapshot(3, "B", None, snapshot='[{"speed": 1}]'),
    ]
    populated_fields = [
        row for row in run("fallback_usage", snapshots=rows) if row[1:] != (0, 0, 3)
    ]
    assert populated_fields == [
        ("altitude", 1, 1, 1),
        ("callsign", 1, 0, 2),
        ("icao", 1, 1, 1),
        ("squawk", 0, 1, 2),
    ]


def test_snapshot_key_profile(run):
    payloads = [
        '{"a": 1, "A": null, "n": {"deep": 1}}',
        '{"\\u0061": 2.5, "n": []}',
        '{"a": "1", "": false}',
        '["a"]',
    ]
    rows = [
        snapshot(hour, None, t(f"{hour}:00"), snapshot=payload)
        for hour, payload in enumerate(payloads, start=10)
    ]
    assert run("snapshot_key_profile", snapshots=rows) == [
        ("", "boolean", 1, t("12:00"), t("12:00")),
        ("A", "null", 1, t("10:00"), t("10:00")),
        ("a", "number", 2, t("10:00"), t("11:00")),
        ("a", "string", 1, t("12:00"), t("12:00")),
        ("n", "array", 1, t("11:00"), t("11:00")),
        ("n", "object", 1, t("10:00"), t("10:00")),
    ]


def test_late_arrivals(run):
    storage_times = ["09:59:59", "10:00", "10:01", "10:01:00.000001"]
    rows = [
        snapshot(i, "A", t("10:00"), stored_at=t(time))
        for i, time in enumerate(storage_times)
    ]
    result = run("late_arrivals", snapshots=[*rows, snapshot(9, "A", None)])
    assert result == [(date(2026, 3, 2), 4, 1, 2, 1, 0, MINUTE + 1, MINUTE + 1)]


def test_max_age_tradeoff(run):
    rows = [
        position_snapshot(i, "A", time)
        for i, time in enumerate(["10:00", "10:01", "10:16", "10:31:01"])
    ]
    assert run("max_age_tradeoff", snapshots=rows)[:2] == [
        (30, 2, 1, (30 + 870) * SECOND, 2 * 30 * SECOND),
        (60, 1, 1, 840 * SECOND, 2 * 60 * SECOND),
    ]


def test_export_identity_audit(run):
    rows = [
        position_snapshot(1, "AB", "10:00"),
        position_snapshot(2, "AB", "10:01"),
        position_snapshot(3, "ab", "10:00"),
        position_snapshot(4, "OK", "10:00"),
    ]
    rows += [
        position_snapshot(5, None, "10:00", snapshot='{"icao": "GONE"}'),
        position_snapshot(6, None, "10:00"),
        position_snapshot(7, "ok", "11:00"),
    ]
    result = run(
        "export_identity_audit",
        snapshots=rows,
        sessions=[session(1, t("10:00"), t("11:00"))],
    )
    assert result == [(1, "ab", "repeated", 2, 3), (1, "gone", "lost", 0, 1)]


# Synthetic export files; the last one is truncated.
ARCHIVE = [
    {"path": f"exports/{path}", "modified_at": t("00:00"), "body": body}
    for path, body in {
        "station-1/aircraft.json": '{"now":100,"messages":1,"aircraft":'
        '[{"hex":"A","seen":1.5,"lat":1,"lon":2},{"hex":"a","seen":0,"lat":"1","lon":2},{"hex":""},{"hex":7},3]}',
        "station-2/aircraft_replay_1.json": '{"now":200,"aircraft":[{"hex":"a","seen":0},{"hex":"b","seen":5}]}',
        "station-2/aircraft_1.json.tmp": '{"now":1,"messages":0,"aircraft":[{"hex":"c","seen":0}]}',
        "station-2/aircraft_2.json": '{"now":1,"messages":0,"aircraft":[{"hex":"d","seen":0}]',
    }.items()
]


def test_archive_validation(run):
    assert [row[1:] for row in run("archive_validation", archive=ARCHIVE)] == [
        ("latest", "ok", 5, 3, 4, 1),
        ("other", "ok", 1, 0, 1, 0),
        ("session", "unreadable", None, None, None, None),
        ("replay", "bad_shape", None, None, None, None),
    ]


def test_archive_merge(run):
    now = t("10:00").timestamp()
    assert run(
        "archive_merge",
        archive=ARCHIVE,
        snapshots=[position_snapshot(i, icao, "10:00") for i, icao in enumerate("AaE")],
    ) == [
        ("a", "both", 2, 2, 98.5, now),
        ("b", "archive", 1, 0, 195.0, 195.0),
        ("e", "database", 0, 1, now, now),
    ]


def test_station_contributions(run):
    assert run("station_contributions", archive=ARCHIVE) == [
        ("station-1", 2, 1, 1, 1, 0),
        ("station-2", 2, 2, 0, 1, 1),
    ]


def test_aircraft_state_upsert(run):
    rows = [
        snapshot(5, "A", t("10:00"), callsign="FIRST"),
        snapshot(4, "A", t("10:00"), stored_at=at("03-03 00:00")),
        snapshot(6, "a", t("10:00"), stored_at=at("03-04 00:00"), altitude=0),
        snapshot(9, "A", t("09:00"), stored_at=at("03-04 23:59"), callsign="LATE"),
    ]
    assert run("aircraft_state_upsert", snapshots=rows) == [
        ("a", 6, t("10:00"), None, 0, None, None, 2, 4)
    ]


def test_rolling_snapshot_history(run):
    rows = [
        snapshot(1, "A", t("10:04")),
        snapshot(2, "AHEAD", t("11:00"), stored_at=t("10:05")),
        snapshot(3, "AHEAD", t("10:20")),
        snapshot(4, None, t("10:04:59.85"), snapshot='{"icao": "JSON"}'),
        snapshot(5, None, t("10:04:59.85"), stored_at=t("10:05:00.000001")),
    ]
    polls = polls_at(
        "10:03:59", "10:05", "10:05:00.000001", "10:20", "11:01", "11:01", "11:01:01"
    )
    assert run("rolling_snapshot_history", snapshots=rows, polls=polls) == [
        (2, 1, 2, "ahead", 0.0),
        (2, 2, 4, "json", 0.1),
        (2, 3, 1, "a", 60.0),
        (3, 1, 2, "ahead", 0.0),
        (4, 1, 2, "ahead", 0.0),
        (5, 1, 2, "ahead", 60.0),
        (6, 1, 2, "ahead", 60.0),
    ]


def test_stream_session_rotation(run):
    sessions = [
        session(1, t("10:00"), t("12:00")),
        session(2, t("10:30"), t("11:00")),
        session(3, t("13:00"), None),
    ]
    polls = polls_at("10:00", "10:00", "10:30", "11:00", "12:00", "13:00")
    assert run("stream_session_rotation", sessions=sessions, polls=polls) == [
        (1, 1, "aircraft_20260302_100000UTC.json", t("10:00"), t("10:00"), 2, "rotate"),
        (3, 2, "aircraft_20260302_103000UTC.json", t("10:30"), t("10:30"), 1, "rotate"),
        (4, 1, "aircraft_20260302_100000UTC.json", t("11:00"), t("11:00"), 1, "close"),
        (6, 3, "aircraft_20260302_130000UTC.json", t("13:00"), t("13:00"), 1, None),
    ]


def test_stream_session_states(run):
    rows = [
        position_snapshot(2, "A", "10:00", altitude=2),
        position_snapshot(1, "a", "10:00", altitude=1),
        snapshot(3, "A", t("11:00")),
    ]
    sessions = [
        session(1, t("10:00"), t("11:00")),
        session(2, t("10:00"), None),
        session(3, None, t("12:00")),
    ]
    assert run("stream_session_states", snapshots=rows, sessions=sessions) == [
        (1, "a", 2, 2, t("10:00"), 2, 0.0, 0.0),
        (2, "a", 3, 3, t("11:00"), None, None, None),
    ]


def test_stream_first_sightings(run):
    before_midnight = at("03-09 03:59:59")
    midnight = at("03-09 04:00")
    late_stored_at = at("03-10 00:00")
    rows = [
        snapshot(3, "A", before_midnight, stored_at=late_stored_at),
        snapshot(4, "a", at("03-08 12:00"), stored_at=late_stored_at),
    ]
    assert run(
        "stream_first_sightings", snapshots=[snapshot(9, "A", midnight), *rows]
    ) == [
        (date(2026, 3, 8), "a", 3, before_midnight, late_stored_at),
        (date(2026, 3, 9), "a", 9, midnight, midnight),
    ]


def test_stream_message_rate(run):
    messages = [message("A", t("10:04:59.999999"))] * 2 + [
        message("", t("10:05")),
        message("A", None),
    ]
    assert run("stream_message_rate", messages=messages) == [
        (t("10:00"), t("10:05"), 2, 0, 2 / 300),
        *[
            (t(f"10:0{minute}"), t(f"10:0{minute + 5}"), 3, 1, 0.01)
            for minute in range(1, 5)
        ],
        (t("10:05"), t("10:10"), 1, 1, 1 / 300),
    ]
