"""Compute anomaly scores for visits so that spoofed or corrupt aircraft data can be quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.tracks import (
    find_aircraft_bursts,
    is_jump,
    with_distance_and_speed,
)
from airledger.functions.geo import is_valid_position
from airledger.functions.times import MINUTE, SECOND, micros_between
from airledger.models.motion import (
    MAX_ALTITUDE,
    MAX_SPEED,
    MAX_VERTICAL_RATE,
    is_plausible_motion,
)
from airledger.operators.observations import deduplicate_fixes, filter_sightings
from airledger.operators.spells import VISIT_GAP, with_spells
from airledger.workspace import materialize

KMH_PER_KNOT = 1.852
ALTITUDE_BAND = 10_000

# Lower bound on the scale used to standardize each visit feature. Most features have near-zero
# variance in clean traffic, so even slight noise would otherwise produce an extreme score.
MIN_FEATURE_SCALES = {
    "impossible_values": 0.04,
    "position_jumps": 0.05,
    "speed_mismatch": 20.0,
    "climb_mismatch": 300.0,
    "unusual_speed": 40.0,
}

# These features are zero in clean traffic, so they need no baseline from other visits.
_FAULT_FEATURES = ("impossible_values", "position_jumps")
_MIN_VISITS_PER_BAND = 10

# Pseudo-count of valid reports, added to visits with at least one, so a single glitch does not flag a short visit.
_SHRINKAGE_PRIOR_COUNT = 5
_IQR_TO_STDDEV = 1 / 1.349


def compute_visit_features(snapshots: DataFrame) -> DataFrame:
    """Return one row per visit, with its median altitude and the features in :data:`MIN_FEATURE_SCALES`.

    The features are the rates of out-of-range reports and of position jumps, the median error between
    reported speed and climb rate and those derived from positions and altitudes, and the median speed.
    """
    elapsed_minutes = micros_between("previous.captured_at", "captured_at") / MINUTE
    is_measurable = elapsed_minutes.between(SECOND / MINUTE, 2) & ~is_jump()
    climb_rate = (
        F.col("altitude").cast("double") - F.col("previous.altitude")
    ) / elapsed_minutes
    points = deduplicate_fixes(snapshots, ["altitude", "speed", "vertical_rate"])
    legs = (
        with_distance_and_speed(points, ["hex"], find_aircraft_bursts(snapshots))
        .filter(elapsed_minutes <= VISIT_GAP / MINUTE)
        .select(
            "hex",
            "captured_at",
            "snapshot_id",
            is_jump().alias("is_jump"),
            F.when(
                is_measurable, F.abs(F.col("speed_kmh") / KMH_PER_KNOT - _valid_speed())
            ).alias("speed_error"),
            F.when(is_measurable, F.abs(climb_rate - _valid_vertical_rate())).alias(
                "climb_error"
            ),
        )
    )
    reports = filter_sightings(snapshots).select(
        "hex",
        "captured_at",
        "snapshot_id",
        (is_plausible_motion() & is_valid_position(F.col("lat"), F.col("lon")))
        .eqNullSafe(False)
        .alias("is_impossible"),
        F.when(F.col("altitude").between(0, MAX_ALTITUDE), F.col("altitude")).alias(
            "altitude"
        ),
        _valid_speed().alias("speed"),
    )

    def smoothed_rate(flag_col: str) -> Column:
        return F.when(F.bool_and(flag_col), 1.0).otherwise(
            F.count_if(flag_col) / (F.count(flag_col) + _SHRINKAGE_PRIOR_COUNT)
        )

    def approx_median(col_name: str) -> Column:
        return F.percentile_approx(col_name, 0.5, 100)

    return (
        with_spells(
            reports.unionByName(legs, allowMissingColumns=True),
            VISIT_GAP,
            spells_of=reports,
        )
        .groupBy("hex", F.col("spell_no").alias("visit_no"), "first_seen", "last_seen")
        .agg(
            F.count("is_impossible").alias("snapshots"),
            approx_median("altitude").alias("altitude"),
            smoothed_rate("is_impossible").alias("impossible_values"),
            smoothed_rate("is_jump").alias("position_jumps"),
            (approx_median("speed_error") * _shrinkage_weight("speed_error")).alias(
                "speed_mismatch"
            ),
            (approx_median("climb_error") * _shrinkage_weight("climb_error")).alias(
                "climb_mismatch"
            ),
            approx_median("speed").alias("unusual_speed"),
        )
    )


def score_visits(snapshots: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each visit's ``anomaly_score``, top contributing feature (``reason``) and ``hold_back`` flag.

    The score is the Euclidean norm of the features' robust z-scores. These use the median and IQR of
    visits in the same altitude band, so outliers do not distort the baseline. Sparse bands fall back
    to the global baseline. Impossible values and position jumps use a baseline of zero, and a visit
    consisting entirely of either is always flagged.
    """
    altitude_band = F.coalesce(F.floor(F.col("altitude") / ALTITUDE_BAND), F.lit(-1))
    visits = materialize(
        compute_visit_features(snapshots).withColumn("band", altitude_band)
    )
    # Safe to broadcast: one row per altitude band up to MAX_ALTITUDE, plus one for visits with no altitude.
    baseline = F.broadcast(_compute_baseline_quartiles(visits))

    def robust_z_score(name: str) -> Column:
        if name in _FAULT_FEATURES:
            return F.col(name) / MIN_FEATURE_SCALES[name]
        q1, median, q3 = (F.col(f"{name}_quartiles")[i] for i in range(3))
        scale = F.greatest((q3 - q1) * _IQR_TO_STDDEV, F.lit(MIN_FEATURE_SCALES[name]))
        return F.coalesce(F.abs(F.col(name) - median) / scale, F.lit(0.0))

    score = F.sqrt(sum(F.col(name) ** 2 for name in MIN_FEATURE_SCALES))
    top_feature = F.greatest(
        *[
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in MIN_FEATURE_SCALES
        ]
    )
    return (
        visits.join(baseline, "band")
        .withColumns({name: robust_z_score(name) for name in MIN_FEATURE_SCALES})
        .select(
            "hex",
            "visit_no",
            "first_seen",
            "last_seen",
            "snapshots",
            score.alias("anomaly_score"),
            F.when(score > 0, top_feature["name"]).alias("reason"),
            (score > threshold).alias("hold_back"),
        )
    )


def _compute_baseline_quartiles(visits: DataFrame) -> DataFrame:
    """Compute feature quartiles per altitude band, falling back to global quartiles for sparse bands."""
    quartile_cols = {
        name: f"{name}_quartiles"
        for name in MIN_FEATURE_SCALES
        if name not in _FAULT_FEATURES
    }
    quartile_aggs = [
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(alias)
        for name, alias in quartile_cols.items()
    ]
    band_stats = visits.rollup("band").agg(F.count("*").alias("visits"), *quartile_aggs)
    is_sparse = F.col("visits") < _MIN_VISITS_PER_BAND

    def with_global_fallback(col_name: str) -> Column:
        global_quartiles = F.max(F.when(F.col("band").isNull(), F.col(col_name))).over(
            Window.partitionBy()
        )
        return (
            F.when(is_sparse, global_quartiles)
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    return band_stats.select("band", *map(with_global_fallback, quartile_cols.values()))


def _valid_speed() -> Column:
    return F.when(F.col("speed").between(0, MAX_SPEED), F.col("speed"))


def _valid_vertical_rate() -> Column:
    return F.when(
        F.col("vertical_rate").between(-MAX_VERTICAL_RATE, MAX_VERTICAL_RATE),
        F.col("vertical_rate"),
    )


def _shrinkage_weight(col_name: str) -> Column:
    return F.count(col_name) / (F.count(col_name) + _SHRINKAGE_PRIOR_COUNT)
