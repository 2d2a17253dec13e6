"""Build document file names and their relative paths in the export folder."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import format_local_time
from airledger.functions.zones import jvm_zone, zone_abbreviation


class ExportArea(StrEnum):
    """Subdirectories of the export folder that contain finalized documents."""

    SESSIONS = "sessions"
    REPLAYS = "replays"
    REQUESTS = "requests"
    GAPS = "gaps"
    OUTBOX = "outbox"


def document_name(
    started_at: Column | str, prefix: str, zone: Column | str, *, replay: bool = False
) -> Column:
    """Build ``<prefix>[_replay]_YYYYMMDD_HHMMSS<zone>.json`` from a session's local start time.

    ``zone`` is an IANA time zone name or a column of such names.
    """
    is_utc_literal = isinstance(zone, str) and zone == "UTC"
    abbreviation = (
        F.lit("UTC") if is_utc_literal else zone_abbreviation(started_at, F.lit(zone))
    )
    timestamp_str = F.translate(
        format_local_time(started_at, jvm_zone(F.lit(zone))), " -:", "_"
    )
    return F.concat(
        F.lit(f"{prefix}_replay_" if replay else f"{prefix}_"),
        timestamp_str,
        abbreviation,
        F.lit(".json"),
    )


def document_path(area: ExportArea, *keys: str) -> Column:
    """Build ``<area>/<key>/.../<file_name>``. The keys prevent collisions between identical file names."""
    return F.concat_ws(
        "/",
        F.lit(area.value),
        *[F.col(key).cast("string") for key in keys],
        "file_name",
    )


def session_document_path() -> Column:
    """Return the path of a session's document, whether rolling or finalized."""
    return document_path(ExportArea.SESSIONS, "session_id")


def document_names(sessions: DataFrame, prefix: str, zones: Sequence[str]) -> DataFrame:
    """Return live and replay file names per started session and zone, with the number of sessions sharing them."""
    zone = F.col("time_zone")
    return (
        sessions.filter(F.col("started_at").isNotNull())
        .withColumn("time_zone", F.explode(F.lit(list(zones))))
        .select(
            F.col("id").alias("session_id"),
            zone,
            document_name("started_at", prefix, zone).alias("live_name"),
            document_name("started_at", prefix, zone, replay=True).alias("replay_name"),
        )
        .withColumn(
            "sessions_sharing", F.count("*").over(Window.partitionBy(zone, "live_name"))
        )
    )
