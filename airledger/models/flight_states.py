"""Cluster snapshots into flight states, such as ground, climb, cruise and descent, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models.motion import is_plausible_motion
from airledger.sinks.tables import publish
from airledger.workspace import materialize

# Each feature is divided by its scale before distances are computed.
FEATURE_SCALES = {"altitude": 10_000.0, "speed": 100.0, "vertical_rate": 1_000.0}
CENTROID_COLUMNS = ("centre_altitude", "centre_speed", "centre_rate")

Centroid = tuple[float, ...]


def fit_centroids(snapshots: DataFrame, num_states: int = 6) -> list[Centroid]:
    """Return the k-means centroids in the original units, sorted by ascending altitude.

    Returns fewer than ``num_states`` centroids if there are not enough distinct points. Duplicate
    points, which parked aircraft send in large numbers, are collapsed into one weighted sample.
    """
    scaled_features = F.array(
        *[F.col(name) / scale for name, scale in FEATURE_SCALES.items()]
    )
    point_counts = (
        snapshots.filter(is_plausible_motion())
        .groupBy(*FEATURE_SCALES)
        .agg(F.count("*").alias("weight"))
    )
    training_df = materialize(
        point_counts.select(
            array_to_vector(scaled_features).alias("features"), "weight"
        )
    )
    centroids = [row.features for row in training_df.take(num_states + 1)]
    if len(centroids) > num_states:
        # k-means|| can return too few centroids on small inputs; random initialization from distinct points cannot.
        for init_mode in ("k-means||", "random"):
            kmeans = KMeans(
                k=num_states,
                weightCol="weight",
                initMode=init_mode,
                maxIter=100,
                tol=0.01,
                seed=1,
            )
            centroids = kmeans.fit(training_df).clusterCenters()
            if len(centroids) == num_states:
                break
    return sorted(
        tuple(
            float(value * scale)
            for value, scale in zip(centroid, FEATURE_SCALES.values())
        )
        for centroid in centroids
    )


def cluster_flight_states(
    snapshots: DataFrame, folder: str, num_states: int = 6
) -> DataFrame:
    """Fit centroids, write them to ``folder`` and assign each plausible snapshot to the nearest one."""
    state_schema = f"struct<state_no: int, {', '.join(f'{name}: double' for name in CENTROID_COLUMNS)}>"
    centroids = fit_centroids(snapshots, num_states)
    centroid_structs = [
        F.struct(*map(F.lit, (state_no, *centroid)))
        for state_no, centroid in enumerate(centroids)
    ]
    centroid_array = F.array(*centroid_structs).cast(f"array<{state_schema}>")
    publish(
        snapshots.sparkSession.range(1, numPartitions=1).select(
            F.inline(centroid_array)
        ),
        folder,
    )

    squared_distances = F.array(
        *[
            sum(
                ((F.col(name) - value) / FEATURE_SCALES[name]) ** 2
                for name, value in zip(FEATURE_SCALES, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    nearest_index = F.array_position("distances", F.array_min("distances")).cast("int")
    return (
        snapshots.filter(is_plausible_motion())
        .select("snapshot_id", squared_distances.alias("distances"))
        .select(
            "snapshot_id",
            F.try_element_at(centroid_array, nearest_index).alias("state"),
        )
        .select("snapshot_id", "state.*")
    )
