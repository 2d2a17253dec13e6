"""Tests for spherical-cap filters and embedding connected components against brute-force references."""

import itertools
import math

import numpy as np
import pytest

from airledger.llm import embeddings, queries
from airledger.llm.corpus import read_table
from airledger.llm.embeddings import embedding_components
from airledger.llm.product_codes import design_filters, list_decode, normalize_rows
from tests.llm.corpora import (
    compute_component_ids,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def reference_embedding_dedup(rows):
    ids, vectors, labels = zip(*rows)
    matrix = normalize_rows(np.array(vectors))
    adjacency = (matrix @ matrix.T >= 0.93) & np.equal.outer(labels, labels)
    components = compute_component_ids(ids, lambda i, j: adjacency[i, j])
    return sorted(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )


def test_list_decode_matches_brute_force():
    scores = np.random.default_rng(0).standard_normal((20, 3, 6))
    sums = np.array(
        [
            [
                row[range(3), indices].sum()
                for indices in itertools.product(range(6), repeat=3)
            ]
            for row in scores
        ]
    )
    assert np.array_equal(list_decode(scores, 3.0)[:2], np.nonzero(sums >= 3.0))


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(64, 1_000), (64, 10**8), (3, 1_000)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions, vectors
):
    base_vectors, orthogonal = normalize_rows(
        np.random.default_rng(1).standard_normal((2, 400, dimensions))
    )
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    filters = design_filters(dimensions, vectors, 0.93, 0.995, seed=0)
    base_buckets = set(zip(*filters.decode(base_vectors)))

    def compute_collision_rate(other_vectors):
        return len(
            {row for row, _ in base_buckets & set(zip(*filters.decode(other_vectors)))}
        ) / len(base_vectors)

    assert (
        compute_collision_rate(
            0.93 * base_vectors + math.sqrt(1 - 0.93**2) * orthogonal
        )
        > 0.97
    )
    assert compute_collision_rate(orthogonal) < 0.02


def test_counts_each_link_once_in_dense_clusters(spark):
    rng = np.random.default_rng(2)
    centers = normalize_rows(rng.standard_normal((30, 64)))
    cluster_ids = np.concatenate([np.zeros(100, int), rng.integers(30, size=120)])
    noise = rng.choice([0.015, 0.015, 0.04], (220, 1)) * rng.standard_normal((220, 64))
    points = (centers[cluster_ids] + noise) * rng.uniform(0.1, 9, (220, 1))
    points[:20] = points[0]
    rows = list(
        zip(
            rng.permutation(220).tolist(),
            points.tolist(),
            rng.integers(2, size=220).tolist(),
        )
    )
    result = embedding_components(
        table(spark, rows, VECTORS_SCHEMA), recall=1 - 1e-6, tile_size=8
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == reference_embedding_dedup(
        rows
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_counts = []
    original_verify = embeddings._verify

    def verify_spy(tiles, min_cosine):
        tile_counts.append(tiles.count())
        return original_verify(tiles, min_cosine)

    monkeypatch.setattr(embeddings, "_verify", verify_spy)
    near_duplicates = 1 + 0.05 * np.random.default_rng(3).standard_normal((3000, 64))
    result = embedding_components(
        table(
            spark,
            [(*row, 1) for row in enumerate(near_duplicates.tolist())],
            VECTORS_SCHEMA,
        )
    )
    assert set(collect_sorted_rows(result, "n_links", "component_id")) == {(2999, 0)}
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    def make_vector(degrees, length=1.0):
        return [
            length * math.cos(math.radians(degrees)),
            length * math.sin(math.radians(degrees)),
        ]

    connected_rows = [
        (1, make_vector(0, 1e300), 1),
        (2, make_vector(15, 1e-300), 1),
        (3, make_vector(30), 1),
        (3, make_vector(30), 1),
    ]
    disconnected_rows = [
        (4, make_vector(52), 1),
        (5, make_vector(0), 2),
        (6, [*make_vector(0), 0.0], 1),
    ]
    disconnected_rows += [(7, make_vector(0), None), (8, make_vector(0), None)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *connected_rows,
        *disconnected_rows,
        *[(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)],
    ]
    rows += [(None, make_vector(180), 1), (None, make_vector(0), 2)]
    result = embedding_components(
        add_conflicting_columns(
            table(spark, rows, VECTORS_SCHEMA), "kept", "vector", "digest"
        )
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (1, 1, 1, True),
        (2, 3, 1, False),
        (3, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        *[(vec_id, 0, vec_id, True) for vec_id in (6, 7, 8, *range(10, 22))],
        (None, 0, None, False),
        (None, 1, 5, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_matches_brute_force_on_sample_data(spark, recorded):
    rows = collect_sorted_rows(
        read_table(spark, recorded, "embeddings"), "vec_id", "embedding", "label"
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, recorded), *RESULT_COLUMNS
    ) == reference_embedding_dedup(rows)
