"""Reports on each aircraft's full history, beyond its latest state per session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.text import strip_to_null, null_if_empty
from airledger.functions.times import DAY, micros_between, time_slot, utc_day
from airledger.operators.components import connected_components
from airledger.operators.joins import HotKeys, broadcast_if_small
from airledger.operators.observations import (
    filter_with_address,
    recency_key,
    filter_sightings,
)
from airledger.operators.runs import find_value_runs
from airledger.operators.sequences import add_running_total, with_previous_row
from airledger.operators.sessions import (
    build_ended_session_windows,
    build_session_windows,
)
from airledger.operators.spells import (
    VISIT_GAP,
    merge_spell_segments,
    build_spell_segments,
)
from airledger.operators.windows import TimeWindows
from airledger.workspace import materialize

# The transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")
PLACEHOLDER_REGISTRATION = "UNKNOWN"


def summarize_aircraft(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each aircraft's first and last sighting, activity counts, maximum altitude and most frequent callsign."""
    sightings = filter_sightings(snapshots)
    callsign_sort_key = F.when(
        F.col("callsign").isNotNull(), F.struct(-F.col("uses"), "callsign")
    )
    totals = (
        sightings.groupBy(
            "hex",
            strip_to_null("callsign").alias("callsign"),
            utc_day("captured_at").alias("day"),
        )
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
            F.max("altitude").alias("max_altitude"),
        )
        .withColumn(
            "uses", F.sum("snapshots").over(Window.partitionBy("hex", "callsign"))
        )
        .groupBy("hex")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots").alias("snapshots"),
            F.count_distinct("day").alias("days_seen"),
            F.max("max_altitude").alias("max_altitude"),
            F.min_by("callsign", callsign_sort_key).alias("usual_callsign"),
        )
    )
    session_sightings = build_session_windows(sessions).assign(sightings, "captured_at")
    session_counts = session_sightings.groupBy("hex").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    return (
        totals.join(session_counts, "hex", "left")
        .fillna(0, ["sessions"])
        .select(
            "hex",
            "first_seen",
            "last_seen",
            "snapshots",
            "days_seen",
            "sessions",
            "max_altitude",
            "usual_callsign",
        )
    )


def new_aircraft_per_session(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count each session's new aircraft, and those retained or lost since the previous session by start time."""
    order = ["window_start", "session_id"]
    with_previous = with_previous_row(
        build_session_windows(sessions).rows, keys=[], order=order, slice_width=DAY
    )
    windows = TimeWindows(
        materialize(with_previous.withColumn("previous", F.col("previous.session_id"))),
        ["session_id"],
    )
    counts = materialize(
        windows.with_counts(
            windows.assign(filter_sightings(snapshots), "captured_at")
            .select(*order, "previous", "hex")
            .distinct()
            .withColumn(
                "last_seen_in",
                F.lag("session_id").over(Window.partitionBy("hex").orderBy(*order)),
            )
            .groupBy("session_id")
            .agg(
                F.count("*").alias("aircraft"),
                F.count_if(F.col("last_seen_in").isNull()).alias("new_aircraft"),
                F.count_if(F.col("last_seen_in") == F.col("previous")).alias(
                    "kept_aircraft"
                ),
            )
        )
    )
    previous_counts = counts.select(
        F.col("session_id").alias("previous"),
        F.col("aircraft").alias("aircraft_before"),
    )
    day_slot = time_slot("window_start", DAY)
    return (
        add_running_total(
            counts,
            "total_so_far",
            F.col("new_aircraft"),
            keys=[],
            order=order,
            slice_no=day_slot,
        )
        .join(previous_counts, "previous", "left")
        .withColumn(
            "gone_aircraft", F.zeroifnull("aircraft_before") - F.col("kept_aircraft")
        )
        .select(
            "session_id",
            "aircraft",
            "new_aircraft",
            "kept_aircraft",
            "gone_aircraft",
            "total_so_far",
        )
    )


def last_known_fields(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per ended session and aircraft."""

    def latest_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), recency_key()))

    position = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        F.struct("lat", "lon", "captured_at"),
    )
    return (
        build_ended_session_windows(sessions)
        .assign(filter_sightings(snapshots), "captured_at")
        .withColumns(
            {
                "callsign": strip_to_null("callsign"),
                "squawk": null_if_empty("squawk"),
                "position": position,
            }
        )
        .groupBy("session_id", "hex", "window_end")
        .agg(
            F.max("captured_at").alias("last_seen"),
            *[
                latest_non_null(F.col(name)).alias(name)
                for name in ("callsign", "squawk", "altitude", "position")
            ],
        )
        .select("*", "position.lat", "position.lon")
        .withColumn(
            "position_age_micros", micros_between("position.captured_at", "window_end")
        )
        .drop("window_end", "position")
    )


def visits(snapshots: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Sessionize each aircraft's sightings into visits, splitting on gaps longer than ``max_gap`` microseconds."""
    segments = build_spell_segments(
        filter_sightings(snapshots),
        max_gap,
        F.min("altitude").alias("min_altitude"),
        F.max("altitude").alias("max_altitude"),
    )
    previous_visit_end = F.lag("last_seen").over(
        Window.partitionBy("hex").orderBy("spell_no")
    )
    return (
        merge_spell_segments(
            segments,
            F.min("min_altitude").alias("min_altitude"),
            F.max("max_altitude").alias("max_altitude"),
        )
        .withColumn("away_micros", micros_between(previous_visit_end, "first_seen"))
        .withColumnRenamed("spell_no", "visit_no")
    )


def callsign_history(snapshots: DataFrame) -> DataFrame:
    """Build each aircraft's callsign history as numbered versions, each valid until the next begins (SCD Type 2)."""
    with_callsign = (
        filter_sightings(snapshots)
        .withColumn("callsign", strip_to_null("callsign"))
        .filter(F.col("callsign").isNotNull())
    )
    return find_value_runs(with_callsign, "callsign").select(
        "hex",
        F.col("run_no").alias("version_no"),
        "first.callsign",
        F.col("first.captured_at").alias("valid_from"),
        F.col("next.captured_at").alias("valid_to"),
        "snapshots",
    )


def emergency_episodes(snapshots: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Return each contiguous run of an emergency squawk with the squawk that directly followed it.

    Emergencies are rare, so only an aircraft's time slots that contain or directly follow one are sorted.
    """
    with_squawk = (
        filter_sightings(snapshots)
        .filter(F.col("squawk") != "")
        .withColumn("slot", time_slot("captured_at", max_gap))
    )
    emergencies = with_squawk.filter(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
    candidate_slots = materialize(
        emergencies.select(
            "hex", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")
        ).distinct()
    )
    candidates = with_squawk.join(
        broadcast_if_small(candidate_slots, candidate_slots.count()),
        ["hex", "slot"],
        "left_semi",
    )
    is_next_within_gap = micros_between("last_seen", "next.captured_at") <= max_gap
    return (
        find_value_runs(
            materialize(
                candidates.select("hex", "captured_at", "snapshot_id", "squawk")
            ),
            "squawk",
            max_gap,
        )
        .filter(F.col("first.squawk").isin(*EMERGENCY_SQUAWKS))
        .select(
            F.col("first.snapshot_id").alias("first_snapshot_id"),
            "hex",
            "first.squawk",
            F.col("first.captured_at").alias("first_seen"),
            "last_seen",
            "snapshots",
            F.when(is_next_within_gap, F.col("next.squawk")).alias("next_squawk"),
        )
    )


def group_addresses_by_registration(snapshots: DataFrame) -> DataFrame:
    """Group addresses into connected components linked by shared registrations.

    Addresses that share a registration are linked to the lowest one rather than pairwise, so the
    number of edges grows linearly even for a widely shared registration.
    """
    registration = F.nullif(
        F.upper(strip_to_null("registration")), F.lit(PLACEHOLDER_REGISTRATION)
    )
    raw_pairs = filter_with_address(snapshots.select("icao", "registration").distinct())
    normalized_pairs = materialize(
        raw_pairs.select("hex", registration.alias("registration"))
    )
    registered = normalized_pairs.dropna()
    min_addresses = registered.groupBy("registration").agg(
        F.min("hex").alias("first_holder")
    )
    edges = HotKeys.of(registered, ["registration"]).join(
        registered, min_addresses, ["registration"], spread_by="hex"
    )
    roots = connected_components(edges.select("hex", "first_holder"))
    # Attribute each registration to its lowest address so it is counted exactly once in its group.
    members = materialize(
        normalized_pairs.select("hex", F.lit(0).alias("registrations"))
        .union(min_addresses.select("first_holder", F.lit(1)))
        .groupBy("hex")
        .agg(F.sum("registrations").alias("registrations"))
        .join(roots.withColumnRenamed("node", "hex"), "hex", "left")
        .select("hex", F.coalesce("root", "hex").alias("group_hex"), "registrations")
    )
    groups = members.groupBy("group_hex").agg(
        F.count("*").alias("group_size"), F.sum("registrations").alias("registrations")
    )
    hot_keys = HotKeys.of(members, ["group_hex"])
    with_group_stats = hot_keys.join(
        members.drop("registrations"), groups, ["group_hex"], spread_by="hex"
    )
    return with_group_stats.select("hex", *groups.columns)
