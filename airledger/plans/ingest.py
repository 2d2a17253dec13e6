"""Queries that ingest, validate and maintain stored tables and return their resulting state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.ingest.aircraft_state import AircraftStates
from airledger.ingest.dedup import deduplicate_snapshots
from airledger.ingest.stores import MessageStore, SnapshotStore
from airledger.ingest.validation import validate_snapshots
from airledger.plans import sql
from airledger.plans.defaults import resolve_output_folder
from airledger.schemas import MESSAGES, SNAPSHOT_FIELDS, SNAPSHOTS
from airledger.sources.tables import ParquetFolderSource


def _day_label(timestamp: str) -> str:
    return f"coalesce(strftime({sql.utc(timestamp)}, '%Y-%m-%d'), 'undated')"


def snapshot_ingest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load pending snapshot batches into the store, partitioned by capture day, and return a daily summary."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    store.add(ParquetFolderSource(spark, tables).snapshots())
    return store.summary()


SNAPSHOT_INGEST_SQL = f"""
SELECT {_day_label("captured_at")} AS capture_day, count(*) AS snapshots,
    count(DISTINCT {_day_label("stored_at")}) AS batches, count(DISTINCT icao) AS raw_icaos,
    min(captured_at) AS first_at, max(captured_at) AS last_at, coalesce(sum(length(snapshot)), 0)::BIGINT AS json_chars
FROM adsb_snapshots GROUP BY ALL
"""


def message_ingest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load new message log files into the store, partitioned by day, and return a daily summary."""
    store = MessageStore(spark, resolve_output_folder(spark, output))
    store.catch_up(ParquetFolderSource(spark, tables).stream(MESSAGES))
    return store.summary()


MESSAGE_INGEST_SQL = f"""
SELECT {_day_label("received_at")} AS receive_day, count(*) AS messages,
    count(DISTINCT (received_at, icao, msg_type)) AS distinct_rows,
    min(received_at) AS first_at, max(received_at) AS last_at
FROM adsb_messages GROUP BY ALL
"""


def aircraft_state_upsert(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Upsert daily batches into the aircraft state table and return the latest state of each aircraft."""
    state_table = AircraftStates(spark, resolve_output_folder(spark, output))
    state_table.merge_batches(ParquetFolderSource(spark, tables).snapshots())
    return state_table.read()


AIRCRAFT_STATE_UPSERT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY captured_at, snapshot_id) AS age_rank FROM {sql.SIGHTINGS}),
winning_batches AS (
    SELECT hex, {_day_label("stored_at")} AS batch, max(age_rank) AS age_rank FROM ranked GROUP BY hex, batch
    QUALIFY max(age_rank) = max(max(age_rank)) OVER (PARTITION BY hex ORDER BY batch))
SELECT hex, snapshot_id, captured_at, callsign, altitude, lat, lon, writes, age_rank AS snapshots
FROM ranked JOIN (SELECT hex, count(*) AS writes, max(age_rank) AS age_rank FROM winning_batches GROUP BY ALL)
    USING (hex, age_rank)
"""


def snapshot_validation(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Split snapshots into accepted and quarantined sets and return one row per rule violation."""
    snapshots_df = ParquetFolderSource(spark, tables).read_for_parsing(SNAPSHOTS)
    validation = validate_snapshots(snapshots_df, resolve_output_folder(spark, output))
    return validation.quarantine.select(
        "snapshot_id", F.explode("broken_rules").alias("rule")
    )


SNAPSHOT_VALIDATION_SQL = f"""
SELECT * FROM (
    SELECT snapshot_id, unnest([
        CASE WHEN captured_at IS NULL THEN 'no_time' END,
        CASE WHEN captured_at > stored_at THEN 'future_time' END,
        CASE WHEN (icao <> '' OR (json_type(doc, '$.icao') = 'VARCHAR' AND (doc ->> '$.icao') <> '')) IS NOT TRUE
            THEN 'no_icao' END,
        CASE WHEN icao <> '' AND NOT regexp_full_match(icao, '[0-9A-Fa-f]{{6}}') THEN 'bad_icao' END,
        CASE WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'bad_position' END,
        CASE WHEN squawk <> '' AND NOT regexp_full_match(squawk, '[0-7]{{4}}') THEN 'bad_squawk' END,
        CASE WHEN snapshot IS NOT NULL AND doc IS NULL THEN 'bad_json' END]) AS rule
    FROM {sql.PARSED_SNAPSHOTS})
WHERE rule IS NOT NULL
"""


def snapshot_dedup(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and store the snapshots, then return the retained rows."""
    deduplicated_df = deduplicate_snapshots(
        ParquetFolderSource(spark, tables).snapshots(),
        resolve_output_folder(spark, output),
    )
    return deduplicated_df.select(
        "snapshot_id", "icao", "captured_at", "copies", "first_stored_at"
    )


SNAPSHOT_DEDUP_SQL = f"""
SELECT max(snapshot_id) AS snapshot_id, icao, captured_at, count(*) AS copies, min(stored_at) AS first_stored_at
FROM adsb_snapshots GROUP BY captured_at, snapshot, {", ".join(SNAPSHOT_FIELDS)}
"""
