"""Tests for normalizing snapshots into aircraft records: JSON fallbacks, text cleanup, ages and positions."""

import json

import pytest
from pyspark.sql import functions as F

from airledger.functions.text import clean_description, strip
from airledger.functions.times import age_seconds, timestamp_literal
from airledger.operators.records import aircraft_records, extract_snapshot_fields
from airledger.schemas import SNAPSHOTS
from tests.builders import at, create_df, collect_sorted_rows, snapshot

NOW = at("05-09 01:00")

DESCRIPTIONS = {
    "BOEING 737": "BOEING 737",
    '{"BOEING 737, NG",L2J}': "BOEING 737, NG",
    " { A320 ,L2J}\n": "A320",
    '{"A320 ",L2J}': "A320 ",
    "{}": None,
    '{""}': None,
    "{,a}": None,
    "{NULL}": "NULL",
    '{"abc}': "ab",
    '{"ab\U0001f6e9}': "ab",
    '{"}': None,
    '{"a\\"b"}': "a\\",
    '{ "a,b"}': '"a',
    "{{a,b},{c}}": "{a",
    "{a}b}": "a}b",
    '{"a\nb\n}': "a\nb",
    "{abc": "{abc",
    '{"' + "x" * 50_000 + "}": "x" * 49_999,
}

# Each case is (snapshot columns, JSON payload, expected record fields).
FALLBACK_CASES = [
    ({"altitude": 0}, {"altitude": 1200}, {"alt_baro": 0}),
    ({}, {"altitude": 0, "speed": None}, {"alt_baro": 0, "gs": None}),
    (
        {},
        {"altitude": -12.9, "vertical_rate": "64.9"},
        {"alt_baro": -12, "baro_rate": 64},
    ),
    (
        {},
        {"altitude": "ground", "vertical_rate": 2**31, "speed": 3},
        {"alt_baro": None, "baro_rate": None, "gs": 3.0},
    ),
    (
        {},
        {"speed": True, "heading": "NaN", "altitude": "5d"},
        {"gs": None, "track": None, "alt_baro": None},
    ),
    ({"callsign": ""}, {"callsign": " FB1 "}, {"flight": "FB1"}),
    ({"callsign": "   "}, {"callsign": "FB1"}, {"flight": None}),
    ({"callsign": "\tUAL1 "}, {}, {"flight": "UAL1"}),
    ({"registration": " N1 "}, {}, {"r": " N1 "}),
    ({"squawk": "0000"}, {"squawk": 1200}, {"squawk": "0000"}),
    ({}, {"squawk": 1200, "type_code": True}, {"squawk": "1200", "t": "true"}),
    (
        {},
        {"squawk": 0, "type_code": [], "registration": False},
        {"squawk": None, "t": None, "r": None},
    ),
    (
        {},
        {"squawk": "0", "type_code": "[]", "registration": "false"},
        {"squawk": "0", "t": "[]", "r": "false"},
    ),
    ({}, {"registration": {"b": 1, "a": [2.0]}}, {"r": '{"b":1,"a":[2.0]}'}),
    ({"lat": 0.0, "lon": 0.0}, {}, {"lat": 0.0, "lon": 0.0, "seen_pos": 30.0}),
    ({"lon": 2.0}, {"lat": "51.5"}, {"lat": 51.5, "lon": 2.0}),
    (
        {"lat": 1.0},
        {"LON": 2, "more": {"lon": 2}},
        {"lat": None, "lon": None, "seen_pos": None},
    ),
    (
        {"lat": 1.0, "lon": 2.0, "captured_at": None},
        {},
        {"seen": None, "seen_pos": 0.0},
    ),
    ({"captured_at": at("05-09 02:00")}, {}, {"seen": 0.0}),
    ({"icao": None}, {"icao": "FED321"}, {"hex": "fed321", "type": "adsb_icao"}),
    ({"icao": ""}, {}, {"hex": ""}),
]


def test_clean_description_unwraps_array_literals(spark):
    df = spark.createDataFrame([(text,) for text in DESCRIPTIONS], "raw string")
    assert dict(df.select("raw", clean_description("raw")).collect()) == DESCRIPTIONS


def test_strip_matches_python_str_strip(spark):
    texts = [
        f"{character}x{character}" for character in map(chr, [*range(0x3100), 0xFEFF])
    ]
    stripped_df = spark.createDataFrame(
        [(text,) for text in texts], "raw string"
    ).select("raw", strip("raw"))
    assert dict(stripped_df.collect()) == {text: text.strip() for text in texts}


@pytest.mark.parametrize("start", [0, 86_400_000_000, 1_773_000_000_000_000])
def test_age_seconds_matches_python_float_rounding(spark, start):
    offsets_df = spark.range(20_000).select(
        F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("off"), "id"
    )
    micros = F.col("id") * 50_000 + F.col("off") + start
    ages = offsets_df.select(
        micros, age_seconds(timestamp_literal(0), F.timestamp_micros(micros))
    ).collect()
    assert [age for _, age in ages] == [
        round(max(micros, 0) / 1e6, 1) for micros, _ in ages
    ]


def test_columns_fall_back_to_json_payload(spark):
    rows = [
        snapshot(i, "ABC123", at("05-09 00:59:30"), snapshot=json.dumps(payload))
        | columns
        for i, (columns, payload, _) in enumerate(FALLBACK_CASES)
    ]
    records = (
        aircraft_records(create_df(spark, SNAPSHOTS, rows), timestamp_literal(NOW))
        .orderBy("snapshot_id")
        .collect()
    )
    expected = [fields for _, _, fields in FALLBACK_CASES]
    assert [
        {name: record[name] for name in fields}
        for record, fields in zip(records, expected)
    ] == expected


def test_extracts_fields_only_from_valid_json_objects(spark):
    # The malformed JSON strings are synthetic test data.
    expected_speeds = {
        ' {"speed": 1}\n': 1.0,
        '{"speed": 1, "speed": 2}': 2.0,
        '{"\\u0073peed": 3}': 3.0,
        '{"speed": 1} x': None,
        '{"speed": 1}]': None,
        '{"speed": 1},{"speed": 2}': None,
        '[{"speed": 1}]': None,
        '{"speed": 1, "lat": [}': None,
        '{"speed": 1, "lat": NaN}': None,
        '{"speed": 1, "icao": "a\\qb"}': None,
        "{'speed': 1}": None,
    }
    rows = [
        snapshot(i, None, NOW, snapshot=payload)
        for i, payload in enumerate(expected_speeds)
    ]
    assert (
        dict(
            collect_sorted_rows(
                extract_snapshot_fields(create_df(spark, SNAPSHOTS, rows)),
                "snapshot",
                "speed",
            )
        )
        == expected_speeds
    )
