"""Validation rules that quarantine invalid snapshots before export."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import is_valid_position
from airledger.functions.json_values import strict_text, with_parsed_json
from airledger.functions.text import full_match, null_if_empty
from airledger.sinks.tables import publish


class ValidationResult(NamedTuple):
    """Valid snapshots, unchanged, and quarantined snapshots with their ``broken_rules``."""

    accepted: DataFrame
    quarantine: DataFrame


def _violation_conditions(parsed_json: Column) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    return {
        "no_time": F.col("captured_at").isNull(),
        "future_time": F.col("captured_at") > F.col("stored_at"),
        "no_icao": null_if_empty("icao").isNull()
        & null_if_empty(strict_text(parsed_json["icao"])).isNull(),
        "bad_icao": ~full_match(null_if_empty("icao"), "[0-9A-Fa-f]{6}"),
        "bad_position": ~is_valid_position(F.col("lat"), F.col("lon")),
        "bad_squawk": ~full_match(null_if_empty("squawk"), "[0-7]{4}"),
        "bad_json": F.col("snapshot").isNotNull() & parsed_json.isNull(),
    }


def with_broken_rules(snapshots: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the rules each snapshot violates, evaluated on its stored values."""
    violations = [
        F.when(condition, name)
        for name, condition in _violation_conditions(F.col("parsed")).items()
    ]
    parsed = with_parsed_json(snapshots, "parsed", F.col("snapshot"), "icao: variant")
    return parsed.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).drop("parsed")


def validate_snapshots(snapshots: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid snapshots to the ``outcome=accepted`` partition and invalid ones to ``outcome=quarantined``.

    Both outputs come from a single write, so the input is read once and each snapshot lands in exactly one of them.
    """
    outcome = F.when(F.size("broken_rules") == 0, "accepted").otherwise("quarantined")
    published = publish(
        with_broken_rules(snapshots).withColumn("outcome", outcome),
        output_dir,
        partition_by=["outcome"],
    )
    return ValidationResult(
        accepted=published.filter(F.col("outcome") == "accepted").select(
            *snapshots.columns
        ),
        quarantine=published.filter(F.col("outcome") == "quarantined").drop("outcome"),
    )
