"""Row-level queries that read, filter and clean the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.times import timestamp_literal
from airledger.operators import observations, records
from airledger.plans import sql
from airledger.plans.defaults import AS_OF, RECORDING_START
from airledger.schemas import (
    ENTRY_FIELDS,
    NUMERIC_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOTS,
    TEXT_FIELDS,
)
from airledger.settings import DEFAULT_MAX_AGE_SECONDS
from airledger.sources.tables import ParquetFolderSource


def scan_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Read the aircraft snapshots with their declared schema."""
    return ParquetFolderSource(spark, tables).snapshots()


SCAN_SNAPSHOTS_SQL = "SELECT * FROM adsb_snapshots"


def scan_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Read the recording sessions with their declared schema."""
    return ParquetFolderSource(spark, tables).sessions()


SCAN_SESSIONS_SQL = "SELECT * FROM adsb_sessions"


def scan_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw message log with its declared schema, or return an empty DataFrame if it is missing."""
    return ParquetFolderSource(spark, tables).messages()


SCAN_MESSAGES_SQL = "SELECT * FROM adsb_messages"


def filter_recent(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
) -> DataFrame:
    """Return snapshots at most ``max_age_seconds`` old at ``as_of``, including future-dated ones."""
    return observations.filter_recent(
        ParquetFolderSource(spark, tables).snapshots(), as_of, max_age_seconds
    )


FILTER_RECENT_SQL = (
    f"SELECT * FROM adsb_snapshots WHERE captured_at >= {sql.NOW} - INTERVAL 60 SECOND"
)


def filter_window(
    spark: SparkSession,
    tables: str,
    *,
    start: datetime = RECORDING_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return snapshots captured in ``[start, end)``; the defaults exclude null and implausible timestamps."""
    return observations.filter_window(
        ParquetFolderSource(spark, tables).snapshots(), "captured_at", start, end
    )


FILTER_WINDOW_SQL = f"""
SELECT * FROM adsb_snapshots WHERE captured_at >= TIMESTAMPTZ '2026-03-01 05:00:00+00' AND captured_at < {sql.NOW}
"""


def latest_per_aircraft(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest raw snapshot for each ICAO address across the full history."""
    return observations.get_latest_per_aircraft(
        ParquetFolderSource(spark, tables).snapshots().drop("stored_at")
    )


LATEST_PER_AIRCRAFT_SQL = f"""
SELECT * EXCLUDE (stored_at) FROM adsb_snapshots WHERE captured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def extract_snapshot_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each snapshot's loosely typed JSON column into twelve typed columns."""
    extracted_df = records.extract_snapshot_fields(
        ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS)
    )
    return extracted_df.select("snapshot_id", *SNAPSHOT_FIELDS)


EXTRACT_SNAPSHOT_FIELDS_SQL = f"""
SELECT snapshot_id, {", ".join(f"{sql.json_field(field)} AS {field}" for field in SNAPSHOT_FIELDS)} FROM {sql.PARSED_SNAPSHOTS}
"""


def fill_snapshot_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Fill each snapshot's missing values from the JSON column and count the values filled."""
    filled_df = records.fill_and_count(
        ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS)
    )
    return filled_df.select("snapshot_id", *SNAPSHOT_FIELDS, "filled")


_FILLED_COUNT = " + ".join(
    f"({sql.column_field(field)} IS NULL AND {sql.json_field(field)} IS NOT NULL)::INTEGER"
    for field in SNAPSHOT_FIELDS
)
FILL_SNAPSHOT_FIELDS_SQL = f"""
SELECT snapshot_id, {sql.filled(*SNAPSHOT_FIELDS)}, {_FILLED_COUNT} AS filled FROM {sql.PARSED_SNAPSHOTS}
"""


def fill_text_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Fill null or empty values in the six text fields from the JSON column."""
    return records.fill_text_fields(
        ParquetFolderSource(spark, tables).snapshots()
    ).select("snapshot_id", *TEXT_FIELDS)


FILL_TEXT_FIELDS_SQL = (
    f"SELECT snapshot_id, {sql.filled(*TEXT_FIELDS)} FROM {sql.PARSED_SNAPSHOTS}"
)


def fill_numeric_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Fill nulls in the six numeric fields from the JSON column."""
    return records.fill_numeric_fields(
        ParquetFolderSource(spark, tables).snapshots()
    ).select("snapshot_id", *NUMERIC_FIELDS)


FILL_NUMERIC_FIELDS_SQL = (
    f"SELECT snapshot_id, {sql.filled(*NUMERIC_FIELDS)} FROM {sql.PARSED_SNAPSHOTS}"
)


def normalize_hex(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's raw ICAO address and the normalized ``hex`` used in exports."""
    return records.with_hex(ParquetFolderSource(spark, tables).snapshots()).select(
        "snapshot_id", "icao", "hex"
    )


NORMALIZE_HEX_SQL = f"SELECT snapshot_id, raw_icao AS icao, hex FROM {sql.RECORDS}"


def drop_unidentified(spark: SparkSession, tables: str) -> DataFrame:
    """Drop snapshots with no ICAO address in either the column or the JSON, since they cannot be exported."""
    return records.drop_unidentified(normalize_hex(spark, tables))


DROP_UNIDENTIFIED_SQL = f"{NORMALIZE_HEX_SQL} WHERE hex <> ''"


def clean_callsigns(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's callsign, normalized for export."""
    filled_df = records.fill_fields(
        ParquetFolderSource(spark, tables).snapshots(), ["callsign"]
    )
    return records.clean_callsigns(filled_df).select("snapshot_id", "callsign")


CLEAN_CALLSIGNS_SQL = f"SELECT snapshot_id, flight AS callsign FROM {sql.RECORDS}"


def observation_ages(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each snapshot's age at ``as_of`` in seconds, rounded to one decimal place."""
    ages_df = records.observation_ages(
        ParquetFolderSource(spark, tables).snapshots(), timestamp_literal(as_of)
    )
    return ages_df.select("snapshot_id", "captured_at", "seen")


OBSERVATION_AGES_SQL = (
    f"SELECT snapshot_id, captured_at, {sql.seen(sql.NOW)} AS seen FROM adsb_snapshots"
)


def pair_positions(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each snapshot's position and position age, or nulls if either coordinate is missing."""
    positions_df = records.position_records(
        ParquetFolderSource(spark, tables).snapshots(), timestamp_literal(as_of)
    )
    return positions_df.select("snapshot_id", "lat", "lon", "seen_pos")


_SEEN_POS = (
    f"CASE WHEN lat IS NOT NULL THEN coalesce({sql.seen(sql.NOW)}, 0) END AS seen_pos"
)
PAIR_POSITIONS_SQL = f"SELECT snapshot_id, lat, lon, {_SEEN_POS} FROM {sql.RECORDS}"


def aircraft_records(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert each snapshot to a cleaned document entry."""
    entries_df = records.aircraft_records(
        ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS),
        timestamp_literal(as_of),
    )
    return entries_df.select("snapshot_id", *ENTRY_FIELDS)


AIRCRAFT_RECORDS_SQL = f"""
SELECT snapshot_id, hex, type, flight, r, t, "desc", alt_baro, gs, track, baro_rate, squawk,
    {sql.seen(sql.NOW)} AS seen, lat, lon, {_SEEN_POS}
FROM {sql.RECORDS}
"""
