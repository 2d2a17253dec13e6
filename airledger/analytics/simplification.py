"""Track simplification that keeps every dropped fix within a tolerance of the simplified path."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.polylines import thin_sorted_paths
from airledger.functions.times import HOUR, time_slot
from airledger.operators.observations import deduplicate_fixes, fixes
from airledger.workspace import materialize, scratch_tables

# A segment runs between two retained fixes of one track and emits only the retained fixes later than `after`.
_SEGMENT_KEYS = ["hex", "hour", "after"]
_POINT_COLUMNS = ["micros", "lat", "lon", "snapshot_id"]


def simplify_tracks(
    snapshots: DataFrame, tolerance: float = 0.005, max_fixes_in_task: int = 1_000_000
) -> DataFrame:
    """Simplify each aircraft's track per UTC hour with the Douglas-Peucker algorithm and return the retained fixes.

    A fix's error is its distance in degrees from the simplified path interpolated at the same time. Segments
    of up to ``max_fixes_in_task`` fixes are simplified within a single task. Longer ones are first split
    repeatedly at their maximum-error fix using distributed aggregations; the result is the same.
    """
    hour = time_slot("captured_at", HOUR)
    tracks = deduplicate_fixes(snapshots).withColumns(
        {"hour": hour, "after": hour * HOUR - 1, "micros": F.unix_micros("captured_at")}
    )
    points = tracks.select(*_SEGMENT_KEYS, *_POINT_COLUMNS)
    if (
        fixes(snapshots)
        .groupBy("hex", hour)
        .count()
        .where(F.col("count") > max_fixes_in_task)
        .isEmpty()
    ):
        simplified = _simplify_in_partitions(points, tolerance)
    else:
        simplified = _split_and_simplify(points, tolerance, max(max_fixes_in_task, 2))
    captured_at = F.timestamp_micros("micros").alias("captured_at")
    return simplified.where(F.col("micros") > F.col("after")).select(
        "snapshot_id", "hex", captured_at, "dropped_before"
    )


def _split_and_simplify(
    points: DataFrame, tolerance: float, max_fixes: int
) -> DataFrame:
    """Iteratively simplify short segments within partitions, and split long ones or reduce them to their endpoints."""
    results = []
    with scratch_tables(points.sparkSession, "simplification") as save:
        points = save(points)
        while not points.isEmpty():
            oversized_segments = save(
                points.groupBy(*_SEGMENT_KEYS).count().where(F.col("count") > max_fixes)
            )
            results.append(
                _simplify_in_partitions(
                    points.join(oversized_segments, _SEGMENT_KEYS, "left_anti"),
                    tolerance,
                )
            )
            segment_errors = save(
                _find_max_error_fixes(
                    points.join(oversized_segments, _SEGMENT_KEYS, "left_semi")
                )
            )
            results.append(
                _segment_endpoints(segment_errors.where(F.col("error") <= tolerance))
            )
            points = save(
                _split_segments(
                    points, segment_errors.where(F.col("error") > tolerance)
                )
            )
        return materialize(reduce(DataFrame.unionByName, results))


def _simplify_in_partitions(points: DataFrame, tolerance: float) -> DataFrame:
    sorted_points = points.repartition(*_SEGMENT_KEYS).sortWithinPartitions(
        *_SEGMENT_KEYS, "micros"
    )
    schema = f"{points.schema.toDDL()}, dropped_before long"
    return sorted_points.mapInPandas(
        partial(thin_sorted_paths, _SEGMENT_KEYS, tolerance), schema
    )


def _find_max_error_fixes(points: DataFrame) -> DataFrame:
    """Return each segment's endpoints, interior fix count, maximum error and the earliest time that error occurs."""
    point = F.struct(*_POINT_COLUMNS)
    endpoints = points.groupBy(*_SEGMENT_KEYS).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    time_fraction = (F.col("micros") - F.col("first.micros")) / (
        F.col("last.micros") - F.col("first.micros")
    )

    def offset(axis: str) -> Column:
        return F.col(axis) - (
            F.col(f"first.{axis}")
            + (F.col(f"last.{axis}") - F.col(f"first.{axis}")) * time_fraction
        )

    return (
        points.join(endpoints, _SEGMENT_KEYS)
        .where(
            (F.col("micros") > F.col("first.micros"))
            & (F.col("micros") < F.col("last.micros"))
        )
        .withColumn(
            "error",
            F.sqrt(offset("lat") * offset("lat") + offset("lon") * offset("lon")),
        )
        .groupBy(*_SEGMENT_KEYS, "first", "last")
        .agg(
            F.count("*").alias("inner_fixes"),
            F.max("error").alias("error"),
            F.min_by("micros", F.struct(-F.col("error"), "micros")).alias("split_at"),
        )
    )


def _segment_endpoints(segment_errors: DataFrame) -> DataFrame:
    first = F.col("first").withField("dropped_before", F.lit(0).cast("long"))
    last = F.col("last").withField("dropped_before", F.col("inner_fixes"))
    return segment_errors.select(*_SEGMENT_KEYS, F.inline(F.array(first, last)))


def _split_segments(points: DataFrame, segment_errors: DataFrame) -> DataFrame:
    """Split each segment at its maximum-error fix, which ends the first subsegment and starts the second."""
    micros = F.col("micros")
    split_at = F.col("split_at")
    subsegment_keys = F.array_compact(
        F.array(
            F.when(micros <= split_at, F.col("after")),
            F.when(micros >= split_at, split_at),
        )
    )
    with_split = points.join(
        segment_errors.select(*_SEGMENT_KEYS, "split_at"), _SEGMENT_KEYS
    )
    return with_split.select(
        "hex", "hour", F.explode(subsegment_keys).alias("after"), *_POINT_COLUMNS
    )
