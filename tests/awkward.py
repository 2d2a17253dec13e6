"""Random table generators biased toward edge cases: ties, boundary values, polar coordinates, nulls and malformed JSON.

All data, including the corrupted strings, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import at, session

ANCHOR_TIMESTAMPS = list(
    map(
        at,
        [
            "03-01 05:00",
            "03-08 00:00",
            "03-08 05:00",
            "03-08 07:00",
            "03-09 04:00",
            "03-14 18:00",
        ],
    )
)
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    0.05,
    0.15,
    0.25,
    5,
    10,
    30,
    60,
    60.000001,
    120,
    300,
    300.000001,
    900,
    900.000001,
    1800,
    3600,
]
ICAO_ADDRESSES = ["ABC123"] * 3 + [
    "abc123",
    "DEF456",
    "0A0B0C",
    "777777",
    " DEF456",
    "~12AB34",
    "AAAAAA\n",
    "",
    None,
]
COORDINATES = [
    (0.0, 0.0),
    (51.5, -0.01),
    (-21.3, 179.99),
    (-21.3, -179.99),
    (89.99, 10.0),
    (89.99, -170.0),
    (-90.0, 180.0),
]
STRING_VALUES = {
    "callsign": ["UAL1", "UAL1 ", "\tUAL1 ", "ual1", "DLH2", "ÉTÉ3", "   ", "", None],
    "registration": [
        "N1",
        " n1 ",
        "N2",
        "N3",
        "unknown",
        "UNKNOWN",
        " ",
        "",
        None,
        None,
    ],
    "type_code": ["B738", "A320", "a320", "C172", "E190", "AT72", " ", "", None],
    "type_desc": [
        '{"A, B",C}',
        "{ A320 ,L2J}",
        '{"abc}',
        "{,a}",
        '{"x\ny"}',
        " plain ",
        "{}",
        "{",
        "",
        None,
    ],
    "squawk": ["7700", "7700", "7500", "1200", "0000", "8000", "7700\n", "", None],
}
NUMERIC_VALUES = {
    "altitude": [
        0,
        999,
        1000,
        1500,
        1999,
        2000,
        2500,
        10000,
        10001,
        -50,
        2_147_483_647,
        None,
        None,
    ],
    "vertical_rate": [0, -64, 2048, 32640, None],
    "speed": [0.0, 250.5, 4088.0, None],
    "heading": [0.0, 359.9, None],
}
JSON_VALUES = [None, "", " ", "0", 0, 0.0, False, True, [], {}, ["A", 1]]
JSON_VALUES += [1200, -64.9, "51.5", "1e3", "ground", 1e3, "FED321"]
EDGE_CASE_JSON = [
    None,
    None,
    "",
    "null",
    "[]",
    '"{}"',
    '{"icao": "FED321"',
    '{"icao": "FED321"} x',
    "{'lat': 1}",
    "{}",
]
ENTRY_VALUES = {
    "hex": ["abc123", "ABC123", "fed321", "", None, 7],
    "flight": ["UAL1", 'a"é', 5],
    "alt_baro": [1200, -64.9, "ground", 3e9, True],
    "seen": [0, 12.5, 12.5, "1", None],
    "lat": [51.5, 0, "51.5"],
    "lon": [-0.25, [1]],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every input table."""
    rng = Random(seed)
    tied_open_sessions = [
        session(session_id, at("03-14 17:55"), None) for session_id in (0, 500)
    ]
    return {
        "snapshots": [
            _random_snapshot(rng, snapshot_id)
            for snapshot_id in rng.sample(range(1, 5000), 900)
        ],
        "messages": [
            {
                "received_at": _random_timestamp_with_outliers(rng),
                "icao": rng.choice([*ICAO_ADDRESSES, "BEEF00"]),
                "msg_type": 3,
            }
            for _ in range(700)
        ],
        "sessions": [
            _random_session(rng, session_id)
            for session_id in rng.sample(range(1, 500), 24)
        ]
        + tied_open_sessions,
        "polls": [
            {"tick_id": tick_id, "polled_at": _random_timestamp(rng)}
            for tick_id in rng.sample(range(1, 500), 90)
        ],
        "requests": [_random_request(rng, request_id) for request_id in range(30)],
        "archive": [_random_archive_file(rng, station_id) for station_id in range(80)],
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(
        seconds=rng.choice([-1, 1]) * rng.choice(OFFSET_SECONDS)
    )


def _random_timestamp_with_outliers(rng: Random) -> datetime | None:
    outliers = [
        None,
        at("12-31 23:59:59").replace(year=1969),
        at("01-01 00:00").replace(year=2099),
    ]
    return rng.choice(outliers) if rng.random() < 0.015 else _random_timestamp(rng)


def _random_snapshot(rng: Random, snapshot_id: int) -> dict:
    captured_at = _random_timestamp_with_outliers(rng)
    is_in_range = captured_at is not None and captured_at.year == 2026
    delay = timedelta(
        seconds=rng.choice([0, 0, 1, 1, 60, 60.000001, 7200, 200_000, -600])
    )
    lat, lon = (
        degrees + rng.choice([0, 0, 0.004, -0.02, -0.13])
        for degrees in rng.choice(COORDINATES)
    )
    keys = rng.sample(
        ["icao", *STRING_VALUES, *NUMERIC_VALUES, "lat", "lon", "LAT", "a.b"], 8
    )
    payload = json.dumps({key: rng.choice(JSON_VALUES) for key in keys})
    return {
        "snapshot_id": snapshot_id,
        "icao": rng.choice(ICAO_ADDRESSES),
        "captured_at": captured_at,
        "stored_at": (captured_at if is_in_range else ANCHOR_TIMESTAMPS[-1]) + delay,
        "lat": rng.choice([lat] * 12 + [None, 90.5, float("nan")]),
        "lon": rng.choice([lon] * 12 + [None, -180.0, 200.0]),
        "snapshot": payload if rng.random() < 0.75 else rng.choice(EDGE_CASE_JSON),
        **{
            name: rng.choice(values)
            for name, values in (STRING_VALUES | NUMERIC_VALUES).items()
        },
    }


def _random_session(rng: Random, session_id: int) -> dict:
    start = _random_timestamp(rng)
    end = start + timedelta(
        seconds=rng.choice([-60, 0, 0.1, 5, 60, 60, 300, 900, 1800, 3600])
    )
    is_open = (
        start > ANCHOR_TIMESTAMPS[-1] - timedelta(minutes=5) and rng.random() < 0.5
    )
    return session(
        session_id, start if rng.random() < 0.93 else None, None if is_open else end
    )


def _random_request(rng: Random, request_id: int) -> dict:
    days = [
        f"2026-{day}"
        for day in (
            "03-07",
            "03-08",
            "03-08",
            "03-14",
            "03-15",
            "02-30",
            "3-8",
            "03-08\n",
        )
    ]
    time_zones = [
        None,
        "UTC",
        "America/New_York",
        "America/Havana",
        "Asia/Kathmandu",
        "ROC",
        "utc",
        "+05:00",
        "",
    ]
    return {
        "request_id": request_id,
        "requested_at": max(_random_timestamp(rng), _random_timestamp(rng)),
        "day_text": rng.choice([*days, None]),
        "time_zone": rng.choice(time_zones),
    }


def _random_archive_file(rng: Random, station_id: int) -> dict:
    entries = [
        {
            key: rng.choice(values)
            for key, values in ENTRY_VALUES.items()
            if rng.random() < 0.85
        }
        for _ in range(rng.randrange(6))
    ]
    document = {
        "now": rng.choice(
            [1770000000.25] * 4 + [1770000060] * 3 + ["1770000000", None]
        ),
        "messages": rng.choice([12] * 6 + [True, "12"]),
        "aircraft": rng.choice(
            [entries] * 5
            + [[None, 5, "abc123", ["abc123"], *entries], {"hex": "abc123"}, "none", ""]
        ),
    }
    text = json.dumps(document)
    file_names = ["aircraft_1.json"] * 4 + [
        "aircraft_replay_1.json",
        "aircraft.json",
        "aircraft2.json",
        "Aircraft_1.json",
    ]
    return {
        "path": f"exports/station-{station_id}/{rng.choice([*file_names, '.aircraft.json.1.tmp'])}",
        "modified_at": _random_timestamp(rng),
        "body": rng.choice(
            [text + "\n"] * 20
            + [None, "", " ", "null", "7", f"[{text}]", text[:-3], text + text]
        ),
    }
