"""Every catalog query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from airledger.operators.sequences import SLICE_SECONDS_OPTION
from airledger.plans import catalog
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
TIME_SLICED_QUERIES = [
    "callsign_history",
    "emergency_episodes",
    "message_state_lookup",
    "position_jumps",
    "stream_message_match",
]


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, dataset):
    tables = request.getfixturevalue(dataset)
    expected = run_sql(STATEMENTS[name], tables)
    assert expected.num_rows or dataset == "empty"
    assert_same_rows(QUERIES[name](spark, tables), expected)


@pytest.mark.parametrize("slice_seconds", [2, 1_000_000])
@pytest.mark.parametrize("name", TIME_SLICED_QUERIES)
def test_time_slice_duration_does_not_affect_results(
    spark, spark_options, awkward, name, slice_seconds
):
    spark_options({SLICE_SECONDS_OPTION: str(slice_seconds)})
    assert_same_rows(QUERIES[name](spark, awkward), run_sql(STATEMENTS[name], awkward))
