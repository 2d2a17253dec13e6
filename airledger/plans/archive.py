"""Queries on an archive of exported documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import stations
from airledger.exports.retention import plan_retention
from airledger.ingest.archive import (
    AircraftRegistry,
    parse_archive_entries,
    load_archive,
    validate_archive,
)
from airledger.plans import sql
from airledger.plans.defaults import AS_OF, resolve_output_folder
from airledger.schemas import ARCHIVE
from airledger.sinks.delivery import Deliveries
from airledger.sinks.transports import DropFolderTransport, DocumentSender, Transport
from airledger.sources.tables import ParquetFolderSource
from airledger.workspace import qualify_path


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(entry, '$.{key}') = 'VARCHAR' THEN entry ->> '$.{key}' END"


def _json_number(key: str) -> str:
    return f"CASE WHEN {sql.is_number('entry', key)} THEN try_cast(entry ->> '$.{key}' AS DOUBLE) END"


_FILES = f"""(
    SELECT *, {sql.is_number("doc", "now")} AND coalesce(json_type(doc, '$.aircraft') = 'ARRAY', false) AS has_entries
    FROM (SELECT path, split_part(path, '/', -1) AS name, try_cast(body AS JSON) AS doc FROM export_archive))"""
_ENTRIES = f"""(
    SELECT *, nullif(lower({_json_text("hex")}), '') AS hex, now - {_json_number("seen")} AS observed_epoch
    FROM (SELECT path, name, now, unnest(aircraft) AS entry, generate_subscripts(aircraft, 1) AS entry_no
        FROM (SELECT path, name, try_cast(doc ->> '$.now' AS DOUBLE) AS now, doc -> '$.aircraft[*]' AS aircraft
            FROM {_FILES} WHERE has_entries)))"""
_ACCEPTED_ENTRIES = (
    f"(SELECT * FROM {_ENTRIES} WHERE name LIKE 'aircraft%.json' AND hex IS NOT NULL)"
)


def archive_validation(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each archived file's validation status and invalid entry counts."""
    return validate_archive(
        ParquetFolderSource(spark, tables).read_for_parsing(ARCHIVE),
        resolve_output_folder(spark, output),
    )


ARCHIVE_VALIDATION_SQL = f"""
WITH verdicts AS (
    SELECT path,
        CASE WHEN name = 'aircraft.json' THEN 'latest' WHEN name GLOB 'aircraft_replay_*.json' THEN 'replay'
            WHEN name GLOB 'aircraft_*.json' THEN 'session' ELSE 'other' END AS kind,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN has_entries AND {sql.is_number("doc", "messages")} THEN 'ok'
            ELSE 'bad_shape' END AS verdict
    FROM {_FILES})
SELECT * FROM verdicts LEFT JOIN (
    SELECT path, count(entry_no) AS entries, count(entry_no) - count(hex) AS without_hex,
        count(entry_no) - count({_json_number("lat")} + {_json_number("lon")}) AS without_position,
        count(hex) - count(DISTINCT hex) AS repeated_hexes
    FROM verdicts LEFT JOIN {_ENTRIES} USING (path) WHERE verdict = 'ok' GROUP BY ALL) USING (path)
"""


def archive_load(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load archived document entries into a flat, typed table and return it; other files are quarantined."""
    return load_archive(
        ParquetFolderSource(spark, tables).read_for_parsing(ARCHIVE),
        resolve_output_folder(spark, output),
    )


ARCHIVE_LOAD_SQL = f"""
SELECT path, entry_no, hex,
    {", ".join(f'{_json_text(key)} AS "{key}"' for key in ("flight", "r", "t", "desc", "squawk"))},
    {", ".join(f"try_cast(trunc({_json_number(key)}) AS INTEGER) AS {key}" for key in ("alt_baro", "baro_rate"))},
    {", ".join(f"{_json_number(key)} AS {key}" for key in ("gs", "track", "lat", "lon"))},
    observed_epoch
FROM {_ACCEPTED_ENTRIES}
"""


def archive_merge(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Merge the archive and snapshots into the persistent registry of all observed aircraft, and return it."""
    source = ParquetFolderSource(spark, tables)
    registry = AircraftRegistry(spark, resolve_output_folder(spark, output))
    registry.merge_archive(source.read_for_parsing(ARCHIVE))
    registry.merge_snapshots(source.snapshots())
    return registry.read()


ARCHIVE_MERGE_SQL = f"""
SELECT hex,
    CASE WHEN count(path) = 0 THEN 'database' WHEN count(snapshot_id) = 0 THEN 'archive' ELSE 'both' END AS origin,
    count(DISTINCT path) AS documents, count(snapshot_id) AS snapshots,
    min(observed_epoch) AS first_epoch, max(observed_epoch) AS last_epoch
FROM (SELECT hex, path, observed_epoch FROM {_ACCEPTED_ENTRIES} WHERE observed_epoch IS NOT NULL
    UNION ALL BY NAME SELECT hex, snapshot_id, {sql.epoch_seconds("captured_at")} AS observed_epoch FROM {sql.SIGHTINGS})
GROUP BY hex
"""


def station_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Count the aircraft that each station reported, reported with a position, saw first, and saw exclusively."""
    return stations.station_contributions(
        parse_archive_entries(
            ParquetFolderSource(spark, tables).read_for_parsing(ARCHIVE)
        )
    )


STATION_CONTRIBUTIONS_SQL = f"""
SELECT station, count(*) AS entries, count(DISTINCT hex) AS aircraft,
    count(DISTINCT hex) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located_aircraft,
    count(observed_epoch) FILTER (WHERE place = 1) AS first_seen_aircraft,
    count(DISTINCT hex) FILTER (WHERE stations = 1) AS exclusive_aircraft
FROM (SELECT *, row_number() OVER (PARTITION BY hex ORDER BY observed_epoch NULLS LAST, station) AS place,
        count(DISTINCT station) OVER (PARTITION BY hex) AS stations
    FROM (SELECT *, split_part(path, '/', -2) AS station FROM ({ARCHIVE_LOAD_SQL})))
GROUP BY station
"""


def archive_retention(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF, keep_days: int = 30
) -> DataFrame:
    """Flag stale temporary files, expired documents and duplicates in the archive. Nothing is deleted."""
    return plan_retention(
        ParquetFolderSource(spark, tables).read(ARCHIVE), as_of, keep_days
    )


ARCHIVE_RETENTION_SQL = f"""
SELECT path, kind, coalesce(strlen(body), 0) AS bytes,
    CASE WHEN (path LIKE '%.tmp' OR split_part(path, '/', -1) LIKE '.draft-%')
            AND modified_at < {sql.NOW} - INTERVAL 24 HOUR THEN 'leftover'
        WHEN is_finished AND modified_at < {sql.NOW} - INTERVAL 720 HOUR THEN 'expired'
        WHEN is_finished AND body <> '' AND newest <> path THEN 'copy'
        ELSE 'keep' END AS verdict,
    CASE WHEN verdict = 'copy' THEN newest END AS same_as
FROM (SELECT *, first(path) OVER (PARTITION BY is_finished, body ORDER BY modified_at DESC, path DESC) AS newest
    FROM export_archive NATURAL JOIN (
        SELECT path, kind, kind IN ('session', 'replay') AS is_finished FROM ({ARCHIVE_VALIDATION_SQL})))
"""


def document_delivery(
    spark: SparkSession,
    tables: str,
    *,
    transport: Transport | None = None,
    connections: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deliver the archive's session and replay documents, and return the delivery ledger.

    By default, documents are copied to a drop folder in ``output`` using all cluster cores. To post them to a
    service, pass an ``HttpUpload`` and the number of ``connections`` that the service allows.
    """
    output_folder = resolve_output_folder(spark, output)
    sender = DocumentSender(
        transport or DropFolderTransport(qualify_path(spark, f"{output_folder}/drop"))
    )
    deliveries = Deliveries(
        spark,
        f"{output_folder}/ledger",
        sender,
        connections or spark.sparkContext.defaultParallelism,
    )
    deliveries.deliver_archive(ParquetFolderSource(spark, tables).read(ARCHIVE))
    return deliveries.read()
