"""All jobs parse JSON edge cases consistently. The duplicate keys and malformed suffixes are synthetic test data."""

import pytest

from airledger.plans import archive, data_quality, ingest, records
from tests.builders import at, collect_sorted_rows, snapshot

NOW = at("03-01 00:00")
MALFORMED_SUFFIXES = [",null]junk", ",null]", ',{"end":true}]', ',"end"] ']
DUPLICATE_KEY_JSON = (
    '{"now":1,"messages":1,"aircraft":[{"hex":"a"},{"hex":"b","gs":1,"gs":2}]}'
)


@pytest.fixture
def tables(source_of):
    valid_json = [
        '{"icao":"A0","x":{"k":1,"k":2}}',
        '{"icao":1,"icao":"A1"}',
        '{"icao":"A2","x":' + "7" * 1200 + "}",
    ]
    payloads = valid_json + ['{"icao":"A3"}' + suffix for suffix in MALFORMED_SUFFIXES]
    bodies = [
        DUPLICATE_KEY_JSON,
        *[DUPLICATE_KEY_JSON + suffix for suffix in MALFORMED_SUFFIXES],
        "[1],null]junk",
        "null",
    ]
    return source_of(
        snapshots=[
            snapshot(i, None, NOW, snapshot=payload)
            for i, payload in enumerate(payloads)
        ],
        archive=[
            {"path": f"a/aircraft_{i}.json", "modified_at": NOW, "body": body}
            for i, body in enumerate(bodies)
        ],
    ).folder


def test_snapshot_parsing_accepts_duplicate_keys_and_long_numbers_but_not_trailing_data(
    spark, tables
):
    fields_df = records.extract_snapshot_fields(spark, tables).filter(
        "icao IS NOT NULL"
    )
    assert collect_sorted_rows(fields_df, "snapshot_id", "icao") == [
        (0, "A0"),
        (1, "A1"),
        (2, "A2"),
    ]


def test_only_trailing_data_is_flagged_as_bad_json(spark, tables):
    findings = ingest.snapshot_validation(spark, tables).collect()
    assert sorted(row.snapshot_id for row in findings if "bad_json" in str(row)) == [
        3,
        4,
        5,
        6,
    ]


def test_duplicate_key_is_counted_once_with_type_of_last_value(spark, tables):
    profile_df = data_quality.snapshot_key_profile(spark, tables)
    expected = [("icao", "string", 3), ("x", "number", 1), ("x", "object", 1)]
    assert (
        collect_sorted_rows(profile_df, "json_key", "json_type", "snapshots")
        == expected
    )


def test_archive_accepts_duplicate_keys_and_rejects_trailing_data(spark, tables):
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            archive.archive_validation(spark, tables), "path", "verdict"
        )
    ]
    assert verdicts == ["ok", *["unreadable"] * 5, "bad_shape"]
    assert collect_sorted_rows(archive.archive_load(spark, tables), "hex", "gs") == [
        ("a", None),
        ("b", 2.0),
    ]
    delivered_df = archive.document_delivery(spark, tables).filter(
        "outcome = 'accepted'"
    )
    assert collect_sorted_rows(delivered_df, "path", "aircraft") == [
        ("a/aircraft_0.json", 2)
    ]
