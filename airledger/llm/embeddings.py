"""Detect near-duplicate vectors with spherical-cap filters: decode, join on filter id, then verify.

Exact duplicates are collapsed before the search. The filter join carries only ids, and a vector is fetched only for
buckets it shares with others. In a hot bucket, near-duplicates around the centroid are linked without pairwise
comparison. The remaining pairs are split into tiles of bounded size, each of which emits neighbour counts and a few
spanning edges instead of every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import lengths_to_offsets, rebatch_by_group
from airledger.llm.clusters import label_components, spanning_stars
from airledger.llm.floods import find_balls
from airledger.llm.product_codes import CapFilters, design_filters, normalize_rows
from airledger.llm.salting import salted_left_join, with_group_aggregates
from airledger.workspace import Save, materialize, scratch_tables

_VECTORS_AT_ONCE = 512
_TILE = ["scope", "filter", "low", "high"]
_TILE_LINKS = "node long, root long, linked long"


def embedding_components(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    tile_size: int = 512,
    seed: int = 0
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label``, returning ``n_links``, ``component_id`` and ``kept``.

    Rows with the same label are linked if their double-precision cosine similarity is at least ``min_cosine``. A
    pair exactly at the threshold is found with probability ``recall``, and closer pairs with higher probability.
    Exact duplicates are always linked, and pairs below the threshold never are. ``n_links`` counts a row's direct
    neighbours. ``component_id`` is the smallest id in its connected component, and rows with that id are ``kept``.
    ``tile_size`` affects only performance.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Repeated rows are linked like any other exact duplicates. A
    null id never labels a component and is never kept. Extra columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1], and recall in (0, 1).")
    with scratch_tables(vectors.sparkSession, "embeddings") as save:
        prepared = _prepare_vectors(vectors)
        by_digest = prepared.filter(F.col("digest").isNotNull()).groupBy(
            "digest", "scope"
        )
        deduplicated = by_digest.agg(
            *[F.min(name).alias(name) for name in ("vec_id", "vector")],
            F.count("*").alias("copies")
        )
        nodes = save(deduplicated.withColumn("node", F.monotonically_increasing_id()))
        scope_stats = nodes.groupBy("scope").agg(
            F.count("*").alias("size"), F.max(F.size("vector")).alias("dimensions")
        )
        max_scope_size, dimensions = scope_stats.agg(
            F.max("size"), F.max("dimensions")
        ).first()
        filters = design_filters(
            dimensions or 1, max_scope_size or 1, min_cosine, recall, seed
        )

        decoded = save(
            _with_filters(nodes.select("node", "scope", "vector", "copies"), filters)
        )
        matches = _join_and_verify(decoded, min_cosine, tile_size, save)
        edges = matches.filter(F.col("node") != F.col("root")).select("node", "root")
        neighbour_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
        results = nodes.join(
            label_components(nodes, edges, "vec_id", save), "node"
        ).join(neighbour_counts, "node", "left")
        n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
        per_digest = results.select("digest", n_links.alias("n_links"), "component_id")
        joined = salted_left_join(
            prepared.select("vec_id", "digest"), per_digest, "digest", ["vec_id"]
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            joined.select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
            )
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Select each row's ``vector``, blocking key (``scope``) and 128-bit ``digest``, which is null for invalid rows."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    scope = F.xxhash64("label", F.size("embedding"))
    hashes = [
        F.xxhash64(F.lit(field), scope, "embedding").alias(field)
        for field in ("high", "low")
    ]
    digest = F.when(is_valid, F.struct(*hashes))
    return vectors.select(
        "vec_id",
        F.col("embedding").alias("vector"),
        scope.alias("scope"),
        digest.alias("digest"),
    )


def _unit_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a double-precision matrix of L2-normalized rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return normalize_rows(matrix)


def _with_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Add ``filters``: the sorted ids of the filters that each vector passes."""

    @F.arrow_udf("array<long>")
    def decode(vectors: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(vectors), _VECTORS_AT_ONCE):
            matrix = _unit_matrix(
                vectors.slice(start, _VECTORS_AT_ONCE), filters.words.shape[1]
            )
            row_idx, filter_ids = filters.decode(matrix)
            chunks.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_idx, minlength=len(matrix))),
                    filter_ids,
                )
            )
        return pa.concat_arrays(chunks)

    return nodes.withColumn("filters", decode("vector"))


def _join_and_verify(
    decoded: DataFrame, min_cosine: float, tile_size: int, save: Save
) -> DataFrame:
    """Match nodes that share a filter. Return each ``node`` with partial ``linked`` counts and a connected ``root``."""
    exploded = decoded.withColumn("filter", F.explode("filters"))
    entries = exploded.select("node", F.struct("scope", "filter").alias("cell"))
    collisions = save(
        with_group_aggregates(
            entries, ["cell"], ["node"], members=(F.sum, F.lit(1))
        ).filter(F.col("members") > 1)
    )
    largest_bucket = F.max_by("cell", F.struct("members", "cell")).alias("crowd")
    hot_bucket_nodes = (
        collisions.filter(F.col("members") > tile_size)
        .groupBy("node")
        .agg(largest_bucket)
    )
    balls = find_balls(decoded.join(hot_bucket_nodes, "node"), min_cosine, save)
    ball_entries = save(
        collisions.join(balls, "node", "left").select(
            "cell", "node", F.coalesce("ball", "node").alias("ball")
        )
    )

    tiles = _assign_tiles(ball_entries, tile_size).join(decoded.drop("scope"), "node")
    earlier_filters = F.slice(
        "filters", 1, F.array_position("filters", F.col("filter")).cast("int") - 1
    )
    verified = save(
        _verify(
            tiles.withColumn("earlier", earlier_filters).drop("filters"), min_cosine
        )
    )
    return verified.unionByName(balls.withColumnRenamed("ball", "root"))


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each filter bucket into parts; tile ``(low, high)`` holds the members of those two parts.

    Members of the bucket's largest ball go in the last parts, which are paired only with parts outside the ball.
    """
    ball_sizes = entries.groupBy("cell", "ball").count().groupBy("cell")
    inner_count = F.when(F.max("count") > 1, F.max("count")).otherwise(0)
    layouts = ball_sizes.agg(
        F.when(inner_count > 0, F.max_by("ball", F.struct("count", "ball"))).alias(
            "largest"
        ),
        F.ceil(inner_count / tile_size).alias("inner_parts"),
        F.ceil((F.sum("count") - inner_count) / tile_size).alias("outer_parts"),
    )
    inner_parts = F.col("inner_parts")
    outer_parts = F.col("outer_parts")
    is_inner = F.col("ball") == F.col("largest")
    entry_hash = F.xxhash64("node", "cell")
    part = F.when(is_inner, outer_parts + F.pmod(entry_hash, inner_parts)).otherwise(
        F.pmod(entry_hash, outer_parts)
    )
    paired_part = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_inner, outer_parts).otherwise(outer_parts + inner_parts) - 1,
        )
    )
    candidates = salted_left_join(entries, layouts, "cell", ["node"]).filter(
        outer_parts > 0
    )
    replicated = candidates.select(
        "cell.*", "node", "ball", part.alias("part"), paired_part.alias("partner")
    )
    tile_keys = {
        "low": F.least("part", "partner"),
        "high": F.greatest("part", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner")


def _verify(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify the pairs in each tile. Return matched nodes with partial ``linked`` counts and a connected ``root``."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_group(batches, _TILE):
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            neighbour_counts = np.zeros(len(rows), np.int64)
            roots = np.arange(len(rows))
            for src, dst in _find_similar_pairs(rows, bounds, min_cosine):
                np.add.at(neighbour_counts, src, copies[dst])
                np.add.at(neighbour_counts, dst, copies[src])
                members, local_roots = (
                    (dst, src) if len(src) == 1 else spanning_stars(src, dst)
                )
                roots[members] = local_roots
            members = np.flatnonzero(neighbour_counts)
            unique_nodes, local_roots = spanning_stars(
                nodes[members], nodes[roots[members]]
            )
            totals = np.bincount(
                np.searchsorted(unique_nodes, nodes[members]),
                neighbour_counts[members],
                len(unique_nodes),
            )
            yield pa.record_batch(
                {
                    "node": unique_nodes,
                    "root": local_roots,
                    "linked": totals.astype(np.int64),
                }
            )

    return (
        tiles.repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "part")
        .mapInArrow(verify_partition, _TILE_LINKS)
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of similar pairs per tile. Each pair is counted once, under its first shared filter."""
    matrix = _unit_matrix(
        rows["vector"], rows["vector"].value_lengths().to_numpy().max()
    )
    earlier_filters = rows["earlier"].flatten().to_numpy()
    earlier_counts = rows["earlier"].value_lengths().to_numpy()
    earlier_offsets = lengths_to_offsets(earlier_counts)
    low, high, part, ball = (
        rows[name].to_numpy() for name in ("low", "high", "part", "ball")
    )
    for start, end in pairwise(bounds.tolist()):
        is_diagonal = low[start] == high[start]
        left_end = start + np.count_nonzero(part[start:end] == low[start])
        right_start = start if is_diagonal else left_end
        is_similar = matrix[start:left_end] @ matrix[right_start:end].T >= min_cosine
        # Pairs within a ball are already counted. A node outside all balls is treated as a singleton ball.
        is_similar &= (np.less if is_diagonal else np.not_equal)(
            ball[start:left_end, None], ball[right_start:end]
        )
        if not is_similar.any():
            continue
        filter_idx = np.unique(
            earlier_filters[earlier_offsets[start] : earlier_offsets[end]],
            return_inverse=True,
        )[1]
        membership = np.zeros((end - start, filter_idx.max(initial=0) + 1), np.float32)
        membership[
            np.repeat(np.arange(end - start), earlier_counts[start:end]), filter_idx
        ] = 1
        src, dst = np.nonzero(
            is_similar
            & (
                membership[: left_end - start] @ membership[right_start - start :].T
                == 0
            )
        )
        if len(src):
            yield src + start, dst + right_start
