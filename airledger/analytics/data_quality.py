"""Data quality reports on the raw snapshots used for export: completeness, JSON contents, latency and addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.json_values import json_type, with_json_members
from airledger.functions.text import clean_description
from airledger.functions.times import (
    SECOND,
    floor_div,
    micros_between,
    time_slot,
    utc_day,
)
from airledger.operators.observations import recency_key, filter_sightings
from airledger.operators.records import (
    column_value,
    json_value,
    parse_snapshot_json,
    with_hex,
)
from airledger.operators.sequences import add_running_total
from airledger.operators.sessions import build_ended_session_windows
from airledger.operators.spells import VISIT_GAP
from airledger.schemas import SNAPSHOT_FIELDS
from airledger.workspace import materialize


def build_description_lookup(snapshots: DataFrame) -> DataFrame:
    """Return each raw type description with its frequency and cleaned form, computed once per distinct value."""
    counts = (
        snapshots.filter(F.col("type_desc").isNotNull())
        .groupBy("type_desc")
        .agg(F.count("*").alias("snapshots"))
    )
    return counts.withColumn("cleaned", clean_description("type_desc"))


def fallback_usage(snapshots: DataFrame) -> DataFrame:
    """For each field, count the snapshots that have it in its column, only in the JSON, or not at all."""
    agg_exprs = [F.count("*").alias("total")]
    stack_args = []
    for field in SNAPSHOT_FIELDS:
        in_column = F.col(f"{field}_in_column")
        in_json = F.col(f"{field}_in_json")
        agg_exprs.append(F.count(column_value(field)).alias(f"{field}_in_column"))
        agg_exprs.append(
            F.count(F.when(column_value(field).isNull(), json_value(field))).alias(
                f"{field}_in_json"
            )
        )
        stack_args.extend(
            [F.lit(field), in_column, in_json, F.col("total") - in_column - in_json]
        )
    totals = parse_snapshot_json(snapshots, SNAPSHOT_FIELDS, only_with_gaps=True).agg(
        *agg_exprs
    )
    unpivot_expr = F.stack(F.lit(len(SNAPSHOT_FIELDS)), *stack_args)
    return totals.select(
        unpivot_expr.alias("field", "from_column", "from_json", "absent")
    )


def profile_json_keys(snapshots: DataFrame) -> DataFrame:
    """Return the count and the first and last storage time for each top-level JSON key and value type."""
    members = with_json_members(snapshots, "members", F.col("snapshot"))
    return (
        members.select(
            "stored_at", F.explode_outer("members").alias("json_key", "value")
        )
        .filter(F.col("json_key").isNotNull())
        .groupBy("json_key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("snapshots"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )


def late_arrivals(snapshots: DataFrame, max_age_seconds: int) -> DataFrame:
    """Count the snapshots that are future-dated, on time or too late for the rolling view, per UTC storage day.

    The median and 99th percentile of the delay are exact. They use a running count over the distinct
    delays, partitioned into one-second buckets to avoid processing a whole day in a single task.
    """
    delay, row_count = F.col("delay"), F.col("rows")
    delay_counts = materialize(
        snapshots.filter(F.col("captured_at").isNotNull())
        .groupBy(
            utc_day("stored_at").alias("stored_day"),
            micros_between("captured_at", "stored_at").alias("delay"),
        )
        .agg(F.count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("snapshots") * percent, delay))

    return (
        add_running_total(
            delay_counts,
            "rank",
            row_count,
            keys=["stored_day"],
            order=["delay"],
            slice_no=floor_div(delay, SECOND),
        )
        .join(
            delay_counts.groupBy("stored_day").agg(F.sum(row_count).alias("snapshots")),
            "stored_day",
        )
        .groupBy("stored_day", "snapshots")
        .agg(
            count_rows_where(delay < 0).alias("ahead"),
            count_rows_where(delay.between(0, max_age_seconds * SECOND)).alias(
                "on_time"
            ),
            count_rows_where(delay > max_age_seconds * SECOND).alias("late"),
            percentile(50).alias("median_micros"),
            percentile(99).alias("p99_micros"),
            F.max(delay).alias("max_micros"),
        )
    )


def max_age_tradeoff(
    snapshots: DataFrame, candidate_seconds: Sequence[int], visit_gap: int = VISIT_GAP
) -> DataFrame:
    """Evaluate how each candidate maximum age would have affected the rolling view.

    A low value makes aircraft drop out and reappear: ``dropouts`` counts the gaps within a visit that exceed it,
    and ``hidden_micros`` totals the time out of view. A high value retains departed aircraft (``stale_micros``).
    Gaps within a slot of the smallest candidate age have no effect, so only each slot's endpoints are sorted.
    """
    slots = filter_sightings(snapshots).groupBy(
        "hex", time_slot("captured_at", min(candidate_seconds) * SECOND)
    )
    slot_bounds = slots.agg(
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at")
    )
    next_report_at = F.lead("first_at").over(
        Window.partitionBy("hex").orderBy("first_at")
    )
    gap = F.col("pause")
    max_age = F.col("max_age_seconds").cast("long") * SECOND
    is_dropout = gap <= visit_gap
    return (
        slot_bounds.withColumn("pause", micros_between("last_at", next_report_at))
        .withColumn("max_age_seconds", F.explode(F.lit(sorted(set(candidate_seconds)))))
        .filter(gap.isNull() | (gap > F.least(max_age, F.lit(visit_gap))))
        .groupBy("max_age_seconds")
        .agg(
            F.count_if(is_dropout).alias("dropouts"),
            F.count_distinct(F.when(is_dropout, F.col("hex"))).alias(
                "flickering_aircraft"
            ),
            F.sum(F.when(is_dropout, gap - max_age).otherwise(0)).alias(
                "hidden_micros"
            ),
            F.sum(F.when(is_dropout, 0).otherwise(F.least(gap, max_age))).alias(
                "stale_micros"
            ),
        )
    )


def export_identity_audit(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find the aircraft that are missing (``lost``) or duplicated (``repeated``) in a session's document.

    Documents are deduplicated by raw address. Addresses that differ only in case give an aircraft
    several entries, while aircraft identified only in the JSON collapse into a single entry.
    """
    address_variants = materialize(
        with_hex(build_ended_session_windows(sessions).assign(snapshots, "captured_at"))
        .groupBy("icao", "hex", "session_id")
        .agg(F.count("*").alias("snapshots"), F.max(recency_key()).alias("newest"))
    )
    latest_per_address = address_variants.groupBy("session_id", "icao").agg(
        F.max_by("hex", "newest").alias("hex")
    )
    exported_entries = latest_per_address.withColumn("entry", F.lit(1))
    return (
        address_variants.unionByName(exported_entries, allowMissingColumns=True)
        .groupBy("session_id", "hex")
        .agg(F.count("entry").alias("entries"), F.sum("snapshots").alias("snapshots"))
        .filter((F.col("hex") != "") & (F.col("entries") != 1))
        .withColumn(
            "problem", F.when(F.col("entries") == 0, "lost").otherwise("repeated")
        )
        .select("session_id", "hex", "problem", "entries", "snapshots")
    )
