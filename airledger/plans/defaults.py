"""Default reporting period and time zone for the built-in queries."""

from datetime import date, datetime, timezone
from typing import TypedDict, Unpack

from pyspark.sql import SparkSession

from airledger.settings import ExportSettings
from airledger.workspace import new_folder

RECORDING_START = datetime(2026, 3, 1, 5, tzinfo=timezone.utc)
AS_OF = datetime(2026, 3, 14, 18, tzinfo=timezone.utc)
HOME_ZONE = "America/New_York"
FIRST_DAY = date(2026, 3, 1)
LAST_DAY = date(2026, 3, 14)
REPLAY_DAY = date(2026, 3, 8)
PREDICT_FROM = datetime(2026, 3, 11, tzinfo=timezone.utc)


class ExportOptions(TypedDict, total=False):
    """Keyword arguments that a query forwards to ``ExportSettings``."""

    prefix: str
    zone: str
    max_age_seconds: int
    latest_name: str | None


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder in shared storage."""
    return output or new_folder(spark, "airledger")


def build_export_settings(
    spark: SparkSession, output: str | None, **options: Unpack[ExportOptions]
) -> ExportSettings:
    """Build export settings from ``options``, using the folder returned by :func:`resolve_output_folder`."""
    return ExportSettings(resolve_output_folder(spark, output), **options)
