"""Schemas for the input tables and exported aircraft entries."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Table:
    """An input table definition. An ``optional`` table is read as empty if it is missing from the source."""

    name: str
    time_column: str
    schema: StructType
    optional: bool = False

    def without(self, columns: Collection[str]) -> "Table":
        """Return a copy with ``columns`` dropped from the schema, for readers that do not need them."""
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name not in columns]
            ),
        )


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SNAPSHOTS = Table(
    "adsb_snapshots",
    "captured_at",
    _build_schema(
        snapshot_id=LongType(),
        icao=StringType(),
        captured_at=TimestampType(),
        callsign=StringType(),
        registration=StringType(),
        type_code=StringType(),
        type_desc=StringType(),
        altitude=IntegerType(),
        speed=DoubleType(),
        heading=DoubleType(),
        vertical_rate=IntegerType(),
        lat=DoubleType(),
        lon=DoubleType(),
        squawk=StringType(),
        snapshot=StringType(),
        stored_at=TimestampType(),
    ),
)
MESSAGES = Table(
    "adsb_messages",
    "received_at",
    _build_schema(
        received_at=TimestampType(), icao=StringType(), msg_type=IntegerType()
    ),
    optional=True,
)
SESSIONS = Table(
    "adsb_sessions",
    "started_at",
    _build_schema(id=LongType(), started_at=TimestampType(), ended_at=TimestampType()),
)
POLLS = Table(
    "poll_ticks",
    "polled_at",
    _build_schema(tick_id=LongType(), polled_at=TimestampType()),
)
REPLAY_REQUESTS = Table(
    "replay_requests",
    "requested_at",
    _build_schema(
        request_id=LongType(),
        requested_at=TimestampType(),
        day_text=StringType(),
        time_zone=StringType(),
    ),
)
ARCHIVE = Table(
    "export_archive",
    "modified_at",
    _build_schema(path=StringType(), modified_at=TimestampType(), body=StringType()),
)

# Columns absent from a recorder's native tables. Exports do not require them.
METADATA_COLUMNS = frozenset({"snapshot_id", "stored_at"})
MESSAGE_DETAIL_COLUMNS = frozenset({"icao", "msg_type"})

# Snapshot columns that may also appear, under the same name, as keys of the JSON column.
TEXT_FIELDS = ("icao", "callsign", "registration", "type_code", "type_desc", "squawk")
NUMERIC_FIELDS = ("altitude", "vertical_rate", "speed", "heading", "lat", "lon")
SNAPSHOT_FIELDS = TEXT_FIELDS + NUMERIC_FIELDS

# The keys of an aircraft.json entry, in serialization order.
ENTRY_SCHEMA = _build_schema(
    hex=StringType(),
    type=StringType(),
    flight=StringType(),
    r=StringType(),
    t=StringType(),
    desc=StringType(),
    alt_baro=IntegerType(),
    gs=DoubleType(),
    track=DoubleType(),
    baro_rate=IntegerType(),
    squawk=StringType(),
    seen=DoubleType(),
    lat=DoubleType(),
    lon=DoubleType(),
    seen_pos=DoubleType(),
)
ENTRY_FIELDS = tuple(ENTRY_SCHEMA.names)

# Maps each timestamp column to its partition column in day-partitioned storage.
DAY_PARTITION_COLUMNS = {"captured_at": "capture_day", "received_at": "receive_day"}
