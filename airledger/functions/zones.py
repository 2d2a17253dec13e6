"""IANA time zone names and abbreviations."""

from datetime import datetime, timedelta, timezone
from functools import cache
from zoneinfo import ZoneInfo, available_timezones

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# IANA names that the JVM does not support, mapped to equivalent zones.
_JVM_SUBSTITUTES = {"Factory": "UTC", "ROC": "Asia/Taipei"}


@cache
def zone_names() -> frozenset[str]:
    """Return all IANA zone names. Spark itself also accepts offsets and three-letter IDs such as PST."""
    return frozenset(available_timezones() - {"localtime"})


def is_zone_name(zone: Column) -> Column:
    """Check whether ``zone`` is an exact IANA zone name known to the JVM, which may lack rules for newer zones."""
    known_to_jvm = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), jvm_zone(zone)
    ).isNotNull()
    return (
        F.find_in_set(zone, F.lit(",".join(sorted(zone_names())))) > 0
    ) & known_to_jvm


def jvm_zone(zone: Column) -> Column:
    """Map an IANA zone name to one that Spark's time functions accept."""
    for name, substitute in _JVM_SUBSTITUTES.items():
        zone = F.regexp_replace(zone, f"^{name}$", substitute)
    return zone


def zone_abbreviation(timestamp: Column | str, zone: Column) -> Column:
    """Return the IANA abbreviation in effect at ``timestamp``, such as ``EDT`` or ``-03``.

    The JVM uses different abbreviations (``BRT`` for ``-03``), so this is computed in a pandas UDF. It is
    intended for tables with one row per document.
    """

    @F.pandas_udf("string")
    def abbreviate(seconds: pd.Series, zones: pd.Series) -> pd.Series:
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
        abbreviations = [
            (
                None
                if pd.isna(second)
                else (epoch + timedelta(seconds=second))
                .astimezone(ZoneInfo(name))
                .tzname()
            )
            for second, name in zip(seconds, zones)
        ]
        return pd.Series(abbreviations, dtype=object)

    return abbreviate(F.unix_seconds(timestamp), zone)
