"""Link large groups of near-duplicate vectors without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centroid all match each other. Such a *ball*
needs one dot product per member, leaving only pairs with non-members to be verified.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import let
from airledger.llm.salting import salted_left_join, with_group_aggregates
from airledger.workspace import Save

_ROUNDING_MARGIN = 1e-9


def find_balls(hot_bucket_nodes: DataFrame, min_cosine: float, save: Save) -> DataFrame:
    """Return the nodes near each bucket's centroid, with the smallest as ``ball`` and a ``linked`` neighbour count.

    ``hot_bucket_nodes`` has one row per ``node``, with its bucket (``crowd``), ``vector`` and number of ``copies``.
    """
    members = save(
        hot_bucket_nodes.select(
            "node", "crowd", "copies", _normalize(F.col("vector")).alias("direction")
        )
    )
    coordinates = members.select(
        "crowd", F.posexplode("direction").alias("axis", "value")
    )
    axis_sums = coordinates.groupBy("crowd", "axis").agg(F.sum("value").alias("value"))
    centroids = axis_sums.groupBy("crowd").agg(
        F.sort_array(F.collect_list(F.struct("axis", "value"))).value.alias("centre")
    )

    centroid = F.col("centre")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    is_in_ball = _dot_product(
        F.col("direction"), centroid
    ) > half_angle_cosine * F.sqrt(_dot_product(centroid, centroid))
    ball_members = save(
        salted_left_join(members, centroids, "crowd", ["node"])
        .filter(is_in_ball)
        .drop("direction", "centre")
    )
    balls = with_group_aggregates(
        ball_members, ["crowd"], ["node"], ball=(F.min, "node"), size=(F.sum, "copies")
    )
    return save(
        balls.select("node", "ball", (F.col("size") - F.col("copies")).alias("linked"))
    )


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalize(vector: Column) -> Column:
    """L2-normalize a vector, first scaling by its largest absolute value to avoid overflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: F.transform(values, lambda value: value / scale)
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda vec: divide(vec, F.sqrt(_dot_product(vec, vec))))
