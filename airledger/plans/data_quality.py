"""Queries on the completeness, timeliness and consistency of raw snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import data_quality
from airledger.plans import sql
from airledger.schemas import SNAPSHOT_FIELDS, SNAPSHOTS, TEXT_FIELDS
from airledger.settings import DEFAULT_MAX_AGE_SECONDS
from airledger.sources.tables import ParquetFolderSource


def clean_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lookup table from raw type descriptions to the cleaned names used in exported documents."""
    return data_quality.build_description_lookup(
        ParquetFolderSource(spark, tables).snapshots()
    )


CLEAN_DESCRIPTIONS_SQL = f"""
SELECT type_desc, count(*) AS snapshots, {sql.clean_description("type_desc")} AS cleaned
FROM adsb_snapshots WHERE type_desc IS NOT NULL GROUP BY type_desc
"""


def fallback_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each exported field is read from its column, falls back to the JSON, or is missing."""
    return data_quality.fallback_usage(
        ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS)
    )


_PRESENCE = ", ".join(
    f"""{{field: '{field}', in_column: {sql.column_field(field)} IS NOT NULL,
        in_json: {sql.json_field(field) if field in TEXT_FIELDS else sql.json_number(field)} IS NOT NULL}}"""
    for field in SNAPSHOT_FIELDS
)
FALLBACK_USAGE_SQL = f"""
SELECT field, count(*) FILTER (WHERE in_column) AS from_column,
    count(*) FILTER (WHERE in_json AND NOT in_column) AS from_json,
    count(*) FILTER (WHERE NOT (in_column OR in_json)) AS absent
FROM (SELECT unnest({list(SNAPSHOT_FIELDS)}) AS field)
LEFT JOIN (SELECT unnest([{_PRESENCE}], recursive := true) FROM {sql.PARSED_SNAPSHOTS}) USING (field)
GROUP BY field
"""


def snapshot_key_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the JSON column's implicit schema: its keys, their value types, and when they appeared."""
    return data_quality.profile_json_keys(
        ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS)
    )


SNAPSHOT_KEY_PROFILE_SQL = f"""
SELECT json_key,
    CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN found = 'VARCHAR' THEN 'string'
        ELSE lower(found) END AS json_type,
    count(*) AS snapshots, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM (SELECT stored_at, unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS found FROM {sql.PARSED_SNAPSHOTS})
GROUP BY ALL
"""


def late_arrivals(
    spark: SparkSession, tables: str, *, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS
) -> DataFrame:
    """Compute daily ingestion latency and count the snapshots that arrive too late for the rolling view."""
    return data_quality.late_arrivals(
        ParquetFolderSource(spark, tables).snapshots(), max_age_seconds
    )


LATE_ARRIVALS_SQL = f"""
SELECT {sql.utc("stored_at")}::DATE AS stored_day, count(*) AS snapshots, count(*) FILTER (WHERE delay < 0) AS ahead,
    count(*) FILTER (WHERE delay BETWEEN 0 AND 60000000) AS on_time, count(*) FILTER (WHERE delay > 60000000) AS late,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_micros,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_micros, max(delay) AS max_micros
FROM (SELECT stored_at, {sql.micros("captured_at", "stored_at")} AS delay FROM adsb_snapshots)
WHERE delay IS NOT NULL GROUP BY stored_day
"""


def max_age_tradeoff(
    spark: SparkSession,
    tables: str,
    *,
    candidate_seconds: Sequence[int] = (30, 60, 120, 300, 600),
) -> DataFrame:
    """Measure aircraft dropouts and staleness in the rolling view for each candidate maximum age."""
    return data_quality.max_age_tradeoff(
        ParquetFolderSource(spark, tables).snapshots(), candidate_seconds
    )


MAX_AGE_TRADEOFF_SQL = f"""
WITH pauses AS (
    SELECT hex,
        lead(epoch_us(captured_at)) OVER (PARTITION BY hex ORDER BY captured_at) - epoch_us(captured_at) AS pause
    FROM {sql.SIGHTINGS})
SELECT max_age_seconds, count(hidden) AS dropouts,
    count(DISTINCT hex) FILTER (WHERE hidden > 0) AS flickering_aircraft,
    coalesce(sum(hidden), 0)::BIGINT AS hidden_micros,
    count(*) FILTER (WHERE pause IS NULL OR pause > 900000000) * max_age_seconds * 1000000 AS stale_micros
FROM (SELECT *,
        CASE WHEN pause <= 900000000 THEN nullif(greatest(pause - max_age_seconds * 1000000, 0), 0) END AS hidden
    FROM (SELECT *, unnest([30, 60, 120, 300, 600]) AS max_age_seconds FROM pauses))
GROUP BY max_age_seconds
"""


def export_identity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find aircraft that are duplicated in or missing from a session's exported document."""
    source = ParquetFolderSource(spark, tables)
    return data_quality.export_identity_audit(source.snapshots(), source.sessions())


EXPORT_IDENTITY_AUDIT_SQL = f"""
SELECT session_id, hex, CASE WHEN entries = 0 THEN 'lost' ELSE 'repeated' END AS problem, entries, snapshots
FROM (SELECT session_id, hex, count(*) FILTER (WHERE place = 1) AS entries, count(*) AS snapshots
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id, raw_icao ORDER BY {sql.NEWEST_FIRST}) AS place
        FROM {sql.ENDED_WINDOWS} JOIN {sql.RECORDS} ON {sql.in_window("captured_at")})
    GROUP BY ALL)
WHERE hex <> '' AND entries <> 1
"""
