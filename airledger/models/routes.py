"""Cluster visit tracks into recurring routes, such as approaches and departures."""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import from_cartesian, to_cartesian
from airledger.functions.times import MINUTE, micros_between
from airledger.models.motion import MAX_ALTITUDE
from airledger.operators.joins import HotKeys
from airledger.operators.observations import fixes, filter_sightings
from airledger.operators.spells import VISIT_GAP, with_spells
from airledger.workspace import materialize

WAYPOINTS = 4
MIN_TRACK_KM = 2.0
MAX_COURSE_DIFFERENCE = 30.0
LEVEL_FEET_PER_MINUTE = 200.0

_AXES = "xyz"
_PATH_COLUMNS = [
    f"{metric}{stage}" for stage in range(WAYPOINTS) for metric in (*_AXES, "altitude")
]
_VISIT_KEYS = ["hex", "visit_no"]


@dataclass(frozen=True)
class Routes:
    """Discovered routes with their mean paths, and the visits assigned to each route."""

    routes: DataFrame
    members: DataFrame


def build_visit_paths(snapshots: DataFrame) -> DataFrame:
    """Summarize each visit spanning at least ``MIN_TRACK_KM`` as waypoints, a ``course`` and a ``kind``.

    Each visit is split into equal time buckets. A waypoint is a bucket's median position, which is robust
    to outliers. Missing waypoints are interpolated from their neighbours or filled from the nearest one.
    The kind is ``departure``, ``approach`` or ``level``, based on the mean climb rate.
    """
    duration = micros_between("first_seen", "last_seen")
    stage = F.floor(
        micros_between("first_seen", "captured_at") * WAYPOINTS / (duration + 1)
    )
    metrics = dict(zip(_AXES, to_cartesian(F.col("lat"), F.col("lon"))))
    metrics["altitude"] = F.when(
        F.col("altitude").between(0, MAX_ALTITUDE), F.col("altitude").cast("double")
    )
    last_stage = WAYPOINTS - 1
    climb_rate = F.try_divide(
        F.col(f"altitude{last_stage}") - F.col("altitude0"),
        F.col("duration") * (last_stage / WAYPOINTS / MINUTE),
    )
    kind = F.when(climb_rate > LEVEL_FEET_PER_MINUTE, "departure").when(
        climb_rate < -LEVEL_FEET_PER_MINUTE, "approach"
    )
    return (
        with_spells(fixes(snapshots), VISIT_GAP, spells_of=filter_sightings(snapshots))
        .groupBy(
            "hex",
            F.col("spell_no").alias("visit_no"),
            duration.alias("duration"),
            stage.alias("stage"),
        )
        .agg(
            *[
                F.percentile_approx(value, 0.5, 100).alias(name)
                for name, value in metrics.items()
            ]
        )
        .groupBy(*_VISIT_KEYS, "duration")
        .agg(
            *[
                F.max(F.when(F.col("stage") == i, F.col(name))).alias(f"{name}{i}")
                for i, name in product(range(WAYPOINTS), metrics)
            ]
        )
        .withColumns(
            {
                f"{name}{i}": _interpolate_waypoint(name, i)
                for i, name in product(range(WAYPOINTS), metrics)
            }
        )
        .filter(_length() >= MIN_TRACK_KM)
        .select(
            *_VISIT_KEYS,
            kind.otherwise("level").alias("kind"),
            _course().alias("course"),
            *_PATH_COLUMNS,
        )
    )


def _interpolate_waypoint(metric: str, stage: int) -> Column:
    """Fill a null waypoint value by linear interpolation, falling back to the nearest non-null value."""
    values = [F.col(f"{metric}{i}") for i in range(WAYPOINTS)]
    bounding_pairs = product(reversed(range(stage)), range(stage + 1, WAYPOINTS))
    interpolated = [
        values[low] + (values[high] - values[low]) * (stage - low) / (high - low)
        for low, high in bounding_pairs
    ]
    nearest = [
        values[i] for i in sorted(range(WAYPOINTS), key=lambda i: abs(i - stage))
    ]
    return F.coalesce(values[stage], *interpolated, *nearest)


def discover_routes(
    snapshots: DataFrame, radius_km: float = 15.0, min_visits: int = 3
) -> Routes:
    """Cluster visits whose paths have the same kind and a similar course, and lie within ``radius_km``.

    Paths are first binned by location, course and length. A bin seeds a route unless a similar bin has
    more visits, and each visit is then assigned to its nearest seed. This avoids pairwise comparison of
    visits, and the number of bins near any location is bounded by the grid regardless of traffic volume.
    """
    paths = materialize(build_visit_paths(snapshots))
    bin_keys = [
        "kind",
        *[
            index.alias(f"cell_{axis}")
            for axis, index in zip(_AXES, _grid_cell(radius_km))
        ],
        F.floor(F.col("course") / MAX_COURSE_DIFFERENCE).alias("sector"),
        F.floor(_length() / (2 * radius_km)).alias("reach"),
    ]
    route_id = F.min(F.concat_ws("-", "kind", *_VISIT_KEYS)).alias("route_id")
    bins = materialize(
        paths.groupBy(*bin_keys)
        .agg(route_id, F.count("*").alias("visits"), *_mean_path())
        .select("route_id", "visits", "kind", _course().alias("course"), *_PATH_COLUMNS)
    )
    other_ranks_higher = F.struct("other_visits", "other_route_id") > F.struct(
        "visits", "route_id"
    )
    suppressed_bins = _join_similar_paths(bins, "route_id", bins, radius_km).filter(
        other_ranks_higher
    )
    seeds = materialize(bins.join(suppressed_bins, "route_id", "left_anti"))
    membership = F.struct(
        "deviation_km",
        F.col("other_route_id").alias("route_id"),
        "kind",
        *_PATH_COLUMNS,
    )
    nearest_seed = F.min(membership).alias("nearest")
    candidates = _join_similar_paths(paths, "hex", seeds, radius_km)
    members = materialize(
        candidates.groupBy(*_VISIT_KEYS)
        .agg(nearest_seed)
        .select(*_VISIT_KEYS, "nearest.*")
    )
    routes = (
        members.groupBy("route_id", "kind")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("hex").alias("aircraft"),
            F.avg("deviation_km").alias("spread_km"),
            *_mean_path(),
        )
        .filter(F.col("visits") >= min_visits)
        .select(
            "route_id",
            "kind",
            "visits",
            "aircraft",
            _course().alias("course"),
            _length().alias("length_km"),
            "spread_km",
            F.array(*map(_waypoint, range(WAYPOINTS))).alias("typical_path"),
        )
    )
    return Routes(
        routes,
        members.join(routes, "route_id", "left_semi").select(
            *_VISIT_KEYS, "route_id", "deviation_km"
        ),
    )


def _join_similar_paths(
    paths: DataFrame, salt_by: str, bins: DataFrame, radius_km: float
) -> DataFrame:
    """Join each path to similar bins centred in the same or adjacent grid cells, adding ``other_*`` columns.

    Skewed cells, such as those at an airport, are salted by the ``salt_by`` column to spread them across tasks.
    """
    lookup = bins.select(
        "kind",
        *_PATH_COLUMNS,
        *[F.col(name).alias(f"other_{name}") for name in bins.columns],
    )
    for axis, index in zip(_AXES, _grid_cell(radius_km)):
        lookup = lookup.withColumn(
            f"cell_{axis}", F.explode(F.sequence(index - 1, index + 1))
        )
        paths = paths.withColumn(f"cell_{axis}", index)
    waypoint_distances = [
        F.sqrt(
            sum(
                (F.col(f"{axis}{stage}") - F.col(f"other_{axis}{stage}")) ** 2
                for axis in _AXES
            )
        )
        for stage in range(WAYPOINTS)
    ]
    course_diff = F.radians(F.col("course") - F.col("other_course"))
    is_similar_course = F.cos(course_diff) >= math.cos(
        math.radians(MAX_COURSE_DIFFERENCE)
    )
    join_keys = ["kind", *[f"cell_{axis}" for axis in _AXES]]
    return (
        HotKeys.of(paths, join_keys)
        .join(
            paths,
            lookup.drop(*_PATH_COLUMNS).hint("merge"),
            join_keys,
            spread_by=salt_by,
        )
        .withColumn("deviation_km", sum(waypoint_distances) / WAYPOINTS)
        .filter(is_similar_course & (F.col("deviation_km") <= radius_km))
    )


def _mean_path() -> list[Column]:
    return [F.avg(name).alias(name) for name in _PATH_COLUMNS]


def _grid_cell(size_km: float) -> list[Column]:
    """Return the indices of the 3D grid cell containing the path's centroid."""
    return [
        F.floor(
            sum(F.col(f"{axis}{i}") for i in range(WAYPOINTS)) / (WAYPOINTS * size_km)
        )
        for axis in _AXES
    ]


def _displacement() -> list[Column]:
    return [F.col(f"{axis}{WAYPOINTS - 1}") - F.col(f"{axis}0") for axis in _AXES]


def _length() -> Column:
    return F.sqrt(sum(delta**2 for delta in _displacement()))


def _course() -> Column:
    """Return the bearing from the first waypoint to the last, in degrees clockwise from north."""
    lat, lon = map(F.radians, from_cartesian(F.col("x0"), F.col("y0"), F.col("z0")))
    x, y, z = _displacement()
    east = y * F.cos(lon) - x * F.sin(lon)
    north = z * F.cos(lat) - (x * F.cos(lon) + y * F.sin(lon)) * F.sin(lat)
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def _waypoint(stage: int) -> Column:
    lat, lon = from_cartesian(*[F.col(f"{axis}{stage}") for axis in _AXES])
    return F.struct(
        lat.alias("lat"), lon.alias("lon"), F.col(f"altitude{stage}").alias("altitude")
    )
