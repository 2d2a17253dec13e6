"""Transform raw snapshots into cleaned document entries. None of these transformations shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.json_values import coerce_number, coerce_text, with_parsed_json
from airledger.functions.text import clean_description, strip_to_null, null_if_empty
from airledger.functions.times import age_seconds
from airledger.schemas import (
    ENTRY_FIELDS,
    NUMERIC_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOTS,
    TEXT_FIELDS,
)

PARSED_COLUMN = "parsed_snapshot"

# The aircraft.json source type of every entry, and the mapping from snapshot columns to aircraft.json keys.
ENTRY_TYPE = "adsb_icao"
ENTRY_KEYS = {
    "callsign": "flight",
    "registration": "r",
    "type_code": "t",
    "type_desc": "desc",
    "altitude": "alt_baro",
    "speed": "gs",
    "heading": "track",
    "vertical_rate": "baro_rate",
}


def parse_snapshot_json(
    snapshots: DataFrame, fields: Sequence[str], *, only_with_gaps: bool = False
) -> DataFrame:
    """Parse ``snapshot`` into the struct that :func:`json_value` reads, or null if it is not a valid JSON object.

    With ``only_with_gaps``, parse only rows where at least one of the ``fields`` columns has a missing value.
    """
    raw_json = F.col("snapshot")
    if only_with_gaps:
        raw_json = F.when(
            reduce(or_, [column_value(field).isNull() for field in fields]), raw_json
        )
    schema_fields = ", ".join(f"{field}: string" for field in fields)
    return with_parsed_json(snapshots, PARSED_COLUMN, raw_json, schema_fields)


def column_value(field: str) -> Column:
    """Read a field from its own column. Empty strings become null; whitespace-only strings and zeros are kept."""
    return null_if_empty(field) if field in TEXT_FIELDS else F.col(field)


def json_value(field: str) -> Column:
    """Read a field from the parsed JSON as a string or a double."""
    raw_value = F.col(f"{PARSED_COLUMN}.{field}")
    return (
        coerce_text(raw_value, F.col("snapshot"), field)
        if field in TEXT_FIELDS
        else coerce_number(raw_value)
    )


def _typed_json_value(field: str) -> Column:
    return json_value(field).try_cast(SNAPSHOTS.schema[field].dataType.simpleString())


def extract_snapshot_fields(snapshots: DataFrame) -> DataFrame:
    """Overwrite all twelve field columns with values from the JSON column, cast to their schema types."""
    parsed = parse_snapshot_json(snapshots, SNAPSHOT_FIELDS)
    return parsed.withColumns(
        {field: _typed_json_value(field) for field in SNAPSHOT_FIELDS}
    ).drop(PARSED_COLUMN)


def fill_fields(
    snapshots: DataFrame, fields: Sequence[str] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Fill missing values in ``fields`` from the JSON column."""
    parsed = parse_snapshot_json(snapshots, fields, only_with_gaps=True)
    filled_cols = {
        field: F.coalesce(column_value(field), _typed_json_value(field))
        for field in fields
    }
    return parsed.withColumns(filled_cols).drop(PARSED_COLUMN)


def fill_text_fields(snapshots: DataFrame) -> DataFrame:
    """Fill null and empty text fields from the JSON column."""
    return fill_fields(snapshots, TEXT_FIELDS)


def fill_numeric_fields(snapshots: DataFrame) -> DataFrame:
    """Fill null numeric fields from the JSON column."""
    return fill_fields(snapshots, NUMERIC_FIELDS)


def fill_and_count(snapshots: DataFrame) -> DataFrame:
    """Fill missing values in all twelve fields from the JSON column and add the number filled as ``filled``."""
    populated_count = reduce(
        add, [column_value(field).isNotNull().cast("int") for field in SNAPSHOT_FIELDS]
    )
    return fill_fields(snapshots.withColumn("filled", populated_count)).withColumn(
        "filled", populated_count - F.col("filled")
    )


def normalize_hex(snapshots: DataFrame) -> DataFrame:
    """Add ``hex``: the lowercase address, or an empty string if null. It is not trimmed or validated."""
    return snapshots.withColumn("hex", F.coalesce(F.lower("icao"), F.lit("")))


def drop_unidentified(records: DataFrame) -> DataFrame:
    """Drop the records that have no address."""
    return records.filter(F.col("hex") != "")


def with_hex(snapshots: DataFrame) -> DataFrame:
    """Add the ``hex`` that a snapshot would be exported under, leaving its raw ``icao`` unchanged."""
    filled = fill_fields(snapshots.withColumn("raw_icao", F.col("icao")), ["icao"])
    return normalize_hex(filled).withColumn("icao", F.col("raw_icao")).drop("raw_icao")


def clean_callsigns(snapshots: DataFrame) -> DataFrame:
    """Trim ``callsign`` and convert blank values to null."""
    return snapshots.withColumn("callsign", strip_to_null("callsign"))


def clean_descriptions(snapshots: DataFrame) -> DataFrame:
    """Normalize ``type_desc``, which is often an array literal, to the model name."""
    return snapshots.withColumn("type_desc", clean_description("type_desc"))


def observation_ages(snapshots: DataFrame, as_of: Column | str) -> DataFrame:
    """Add ``seen``, each snapshot's age in seconds at ``as_of``."""
    return snapshots.withColumn("seen", age_seconds("captured_at", as_of))


def pair_positions(records: DataFrame) -> DataFrame:
    """Null out ``lat`` and ``lon`` unless both are set, and add the position's age as ``seen_pos`` (0 if unknown)."""
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    position_cols = {
        "lat": F.col("lat"),
        "lon": F.col("lon"),
        "seen_pos": F.coalesce("seen", F.lit(0.0)),
    }
    return records.withColumns(
        {name: F.when(has_position, value) for name, value in position_cols.items()}
    )


def position_records(snapshots: DataFrame, as_of: Column | str) -> DataFrame:
    """Compute only the address, age and position of each entry, for map rendering."""
    return pair_positions(
        observation_ages(
            normalize_hex(fill_fields(snapshots, ["icao", "lat", "lon"])), as_of
        )
    )


def aircraft_records(snapshots: DataFrame, as_of: Column | str) -> DataFrame:
    """Convert each snapshot to a document entry with its age at ``as_of``. Other columns pass through.

    Missing values are filled before strings are cleaned, so a whitespace-only callsign takes precedence
    over the JSON value and then becomes null.
    """
    passthrough_cols = [
        name for name in snapshots.columns if name not in (*SNAPSHOT_FIELDS, "snapshot")
    ]
    return (
        fill_fields(snapshots)
        .transform(normalize_hex)
        .transform(clean_callsigns)
        .transform(clean_descriptions)
        .transform(observation_ages, as_of)
        .transform(pair_positions)
        .withColumnsRenamed(ENTRY_KEYS)
        .withColumn("type", F.lit(ENTRY_TYPE))
        .select(*passthrough_cols, *ENTRY_FIELDS)
    )
