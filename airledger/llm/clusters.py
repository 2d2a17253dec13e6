"""Cluster near-duplicate pairs into connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.salting import with_group_aggregates
from airledger.operators.components import connected_components
from airledger.workspace import Save

LINKS = "node long, root long"
LINKS_AT_ONCE = 500_000


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract every ``batch_size`` edges into star graphs with the same connectivity and fewer edges than nodes."""

    def build_star_edges(edge_chunks: list) -> pa.RecordBatch:
        nodes, roots = spanning_stars(*map(np.concatenate, zip(*edge_chunks)))
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    buffer, edge_count = [], 0
    for src, dst in edges:
        buffer.append((src, dst))
        edge_count += len(src)
        if edge_count >= batch_size:
            yield build_star_edges(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield build_star_edges(buffer)


def label_components(
    members: DataFrame, edges: DataFrame, id_column: str, save: Save
) -> DataFrame:
    """Label each long ``node`` in ``members`` with its component's smallest node (``root``) and id (``component_id``).

    Members that share a node, such as exact duplicates, need no edge. ``edges`` has the :data:`LINKS` schema. Each
    task first contracts a bounded partition of the edges locally, leaving little work for the distributed passes.
    """
    partition_size = LINKS_AT_ONCE

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
            2 * partition_size,
        )

    partitioned_edges = edges.repartition(edges.count() // partition_size + 1)
    roots = connected_components(partitioned_edges.mapInArrow(contract_batches, LINKS))
    min_ids = members.groupBy("node").agg(F.min(id_column).alias("first"))
    node_roots = save(
        min_ids.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    labels = with_group_aggregates(
        node_roots, ["root"], ["node"], component_id=(F.min, "first")
    )
    return labels.select("node", "root", "component_id")
