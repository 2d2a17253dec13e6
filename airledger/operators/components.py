"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import HotKeys
from airledger.workspace import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component. Roots themselves have no row.

    ``edges`` must have two columns of the same orderable type. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): a chain of n nodes
    takes about log n iterations, the edge count never grows, and no adjacency list is collected.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        directed_edges = checkpoint(
            directed_edges.filter(F.col("node") != F.col("root")).distinct()
        )
        while not _has_converged(directed_edges):
            hot_keys = HotKeys.of(_explode_endpoints(directed_edges), ["end"])
            directed_edges = checkpoint(
                _small_star(_large_star(directed_edges, hot_keys), hot_keys)
            )
        return materialize(directed_edges)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("root", "node")).alias("points", "end"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("end")
        .agg(F.max("points").alias("points"), F.count("*").alias("links"))
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Redirect each edge to its target's minimum outgoing neighbour, if there is one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = hot_keys.join(edges, min_neighbours, ["root"], "left", spread_by="node")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep only each node's edge to its minimum target, and connect its other targets to that minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = hot_keys.join(edges, min_neighbours, ["node"], spread_by="root")
    return joined_df.select(
        source.alias("node"), F.col("least").alias("root")
    ).distinct()
