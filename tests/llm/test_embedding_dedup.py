import math

import numpy as np
import pytest

from tests.llm.corpus import reachable_nodes, table, with_conflicting_columns
from tests.support import rows
from tillbook.llm.embedding_dedup import near_duplicate_vectors
from tillbook.llm.quantiser import ProductQuantiser, unit_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.98: many small, one with a third of rows."""
    rng = np.random.default_rng(0)
    centroids = unit_vectors(rng.normal(size=(count // 5, dim)))
    cluster_ids = np.where(
        np.arange(count) % 3 == 0, 0, rng.integers(len(centroids), size=count)
    )
    return centroids[cluster_ids] + rng.normal(size=(count, dim)) * 0.145 / math.sqrt(
        dim
    )


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.98
    adjacency &= np.equal.outer(labels, labels) & ~np.eye(len(labels), dtype=bool)
    components = reachable_nodes(range(len(labels)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), min(components[n]), n == min(components[n]))
        for n in range(len(labels))
    ]


@pytest.mark.parametrize("sample", [400, 40], ids=["one part", "several parts"])
def test_default_recall_is_high_and_large_probe_radius_is_exact(spark, sample):
    vectors = make_clustered_vectors(1500, 62)
    labels = np.arange(1500) % 2
    embeddings_df = table(
        spark, zip(range(1500), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    settings = {"group_column": "label", "sample_vectors": sample, "block_vectors": 40}
    expected = brute_force_groups(vectors, labels)
    assert (
        rows(near_duplicate_vectors(embeddings_df, probe_deviations=8, **settings))
        == expected
    )
    actual = rows(near_duplicate_vectors(embeddings_df, **settings))
    assert all(
        approx[1] <= exact[1] for approx, exact in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)


@pytest.mark.parametrize("wanted", [1, 100, 1000])
def test_estimated_distances_are_within_quantisation_error(wanted):
    vectors = unit_vectors(make_clustered_vectors(400, 16))
    quantiser = ProductQuantiser.fit(vectors[:200], lists=wanted)
    points = quantiser.project(vectors)
    list_ids, codes, errors = quantiser.encode(points)
    exact = np.linalg.norm(points[:, None] - points, axis=2)
    for list_id in np.unique(list_ids):
        mask = list_ids == list_id
        estimates = quantiser.distances(points, list_id, codes[mask])
        assert np.all(np.abs(estimates - exact[:, mask]) <= errors[mask] + 1e-6)


def test_inverted_lists_stay_small_when_corpus_exceeds_sample_size():
    vectors = unit_vectors(np.random.default_rng(0).normal(size=(32_000, 16)))
    for count in (500, 4000, 32_000):
        quantiser = ProductQuantiser.fit(vectors[:256], lists=count // 20)
        list_ids, _, _ = quantiser.encode(quantiser.project(vectors[:count]))
        assert quantiser.centroids.shape[1] <= 32
        assert np.bincount(list_ids)[list_ids].mean() < 40


@pytest.mark.parametrize("width", [1, 2, 5, 24])
def test_probed_lists_cover_all_neighbours_within_radius(width):
    vectors = unit_vectors(make_clustered_vectors(300, width))
    quantiser = ProductQuantiser.fit(vectors[:32], lists=200)
    points = quantiser.project(vectors)
    list_ids, _, _ = quantiser.encode(points)
    for point, probed in zip(points, quantiser.probes(points, 0.2 + 1e-6), strict=True):
        assert set(list_ids[np.linalg.norm(points - point, axis=1) <= 0.2]) <= set(
            probed
        )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    embeddings = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [1e300, 1e298], 1),
        (None, [1e-300, 0.0], 1),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0], None),
        (24, [1.0, 0.0], None),
        (25, [1.0] + [0.0] * 8, 1),
        (26, [1.0] + [0.0] * 7 + [0.1], 1),
        (27, [1.0] + [0.0] * 7 + [0.9], 1),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(table(spark, embeddings, VECTOR_SCHEMA)), 0.98, "label"
    )
    assert rows(result_df) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        *((n, 0, n, True) for n in (22, 23, 24)),
        (25, 1, 25, True),
        (26, 1, 25, False),
        (27, 0, 27, True),
    ]
