"""Aircraft track analytics: resampling, session tracks, takeoff and landing detection, and position jumps."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import haversine_km
from airledger.functions.times import HOUR, MINUTE, SECOND, floor_div, micros_between
from airledger.operators.observations import deduplicate_fixes, filter_sightings
from airledger.operators.sequences import Bursts, with_previous_row
from airledger.operators.sessions import build_ended_session_windows
from airledger.operators.spells import VISIT_GAP
from airledger.sinks.tables import publish

JUMP_KM = 10.0
JUMP_KMH = 2000.0

_TRACK_KEYS = ["session_id", "hex"]


def find_aircraft_bursts(snapshots: DataFrame) -> Bursts:
    """Find skewed time slices, where one aircraft has too many snapshots for a single task."""
    return Bursts.of(filter_sightings(snapshots), ["hex"], "captured_at")


def with_distance_and_speed(
    points: DataFrame, keys: Sequence[str], bursts: Bursts
) -> DataFrame:
    """Add ``distance_km`` from the previous point and the implied ``speed_kmh``."""
    distance = haversine_km(
        F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")
    )
    hours = micros_between("previous.captured_at", "captured_at") / float(HOUR)
    segments = with_previous_row(
        points, keys=keys, order=["captured_at"], bursts=bursts
    ).withColumn("distance_km", distance)
    return segments.withColumn("speed_kmh", F.try_divide("distance_km", hours))


def is_jump() -> Column:
    """Return a predicate for segments that are too long to be position noise and implausibly fast."""
    return (F.col("distance_km") > JUMP_KM) & (F.col("speed_kmh") > JUMP_KMH)


def position_jumps(snapshots: DataFrame) -> DataFrame:
    """Return position fixes that are implausibly far from the aircraft's previous fix."""
    return (
        with_distance_and_speed(
            deduplicate_fixes(snapshots), ["hex"], find_aircraft_bursts(snapshots)
        )
        .filter(is_jump())
        .withColumn("previous_snapshot_id", F.col("previous.snapshot_id"))
        .select(
            "snapshot_id", "hex", "previous_snapshot_id", "distance_km", "speed_kmh"
        )
    )


def resample_tracks(
    snapshots: DataFrame, step: int = 10 * SECOND, max_gap: int = MINUTE
) -> DataFrame:
    """Resample each aircraft's track at multiples of ``step`` microseconds for synchronized playback.

    A fix exactly at a sample time is used unchanged. Between fixes at most ``max_gap`` apart, position and
    altitude are linearly ``interpolated``, taking the shorter arc in longitude. Nothing is extrapolated.
    """
    points = deduplicate_fixes(snapshots, ["altitude"]).drop("snapshot_id")
    segments = with_previous_row(
        points,
        keys=["hex"],
        order=["captured_at"],
        bursts=find_aircraft_bursts(snapshots),
    )
    start = F.unix_micros("previous.captured_at")
    end = F.unix_micros("captured_at")
    first_tick = (
        floor_div(F.when(end - start <= max_gap, start).otherwise(end - 1), step) + 1
    )
    last_tick = floor_div(end, step)
    ticks = segments.filter(first_tick <= last_tick).withColumn(
        "tick", F.explode(F.sequence(first_tick, last_tick))
    )
    sample_micros = F.col("tick") * step
    is_interpolated = sample_micros < end

    def interpolate(
        col_name: str, wrap: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        previous = F.col(f"previous.{col_name}").cast("double")
        current = F.col(col_name).cast("double")
        interpolated = wrap(
            previous
            + wrap(current - previous) * ((sample_micros - start) / (end - start))
        )
        return F.when(is_interpolated, interpolated).otherwise(current).alias(col_name)

    return ticks.select(
        "hex",
        F.timestamp_micros(sample_micros).alias("sampled_at"),
        is_interpolated.alias("interpolated"),
        interpolate("lat"),
        interpolate("lon", _wrap_longitude),
        interpolate("altitude"),
    )


def _wrap_longitude(degrees: Column) -> Column:
    return degrees - F.when(degrees > 180, 360).when(degrees < -180, -360).otherwise(0)


def takeoffs_and_landings(
    snapshots: DataFrame, max_altitude: int = 3_000, max_gap: int = VISIT_GAP
) -> DataFrame:
    """Return one row per takeoff or landing, with the time and position of its ground fix.

    An altitude of 0 or less counts as on the ground. The airborne fix must be the aircraft's next or previous
    fix with an altitude, in the same visit, no higher than ``max_altitude`` and not across a position jump.
    """
    points = deduplicate_fixes(
        snapshots.filter(F.col("altitude").isNotNull()), ["altitude"]
    )
    prev_altitude = F.col("previous.altitude")
    altitude = F.col("altitude")
    is_landing = altitude <= 0
    ground_fix_cols = [
        F.when(is_landing, F.col(name)).otherwise(F.col(f"previous.{name}")).alias(name)
        for name in ("snapshot_id", "captured_at", "lat", "lon")
    ]
    return (
        with_distance_and_speed(points, ["hex"], find_aircraft_bursts(snapshots))
        .filter(
            (F.least(prev_altitude, altitude) <= 0)
            & F.greatest(prev_altitude, altitude).between(1, max_altitude)
        )
        .filter(
            (micros_between("previous.captured_at", "captured_at") <= max_gap)
            & ~is_jump()
        )
        .select(
            "hex",
            F.when(is_landing, "landing").otherwise("takeoff").alias("movement"),
            *ground_fix_cols,
        )
    )


def export_session_tracks(
    snapshots: DataFrame, sessions: DataFrame, folder: str
) -> DataFrame:
    """Write and return numbered track points per aircraft and ended session, partitioned by session.

    Each point includes ``distance_km`` from the previous point.
    """
    point_cols = ["captured_at", "lat", "lon", "altitude", "snapshot_id"]
    session_fixes = build_ended_session_windows(sessions).assign(
        deduplicate_fixes(snapshots, ["altitude"]), "captured_at"
    )
    points = with_distance_and_speed(
        session_fixes.select(*_TRACK_KEYS, *point_cols),
        _TRACK_KEYS,
        find_aircraft_bursts(snapshots),
    ).select(*_TRACK_KEYS, F.col("place").alias("point_no"), *point_cols, "distance_km")
    sorted_points = points.hint("rebalance", "session_id").sortWithinPartitions(
        *_TRACK_KEYS, "point_no"
    )
    return publish(sorted_points, folder, partition_by=["session_id"])


def summarize_tracks(points: DataFrame) -> DataFrame:
    """Return the fix count, first and last snapshot IDs, and path length of each exported track."""
    return points.groupBy(*_TRACK_KEYS).agg(
        F.count("*").alias("fixes"),
        F.min_by("snapshot_id", "point_no").alias("first_snapshot_id"),
        F.max_by("snapshot_id", "point_no").alias("last_snapshot_id"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("path_km"),
    )
