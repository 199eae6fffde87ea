import math

import numpy as np
import pytest

from hourbook.llm import embeddings
from hourbook.llm.embeddings import link_vectors, required_passes
from tests.llm.corpus import min_component_ids, table
from tests.support import assert_rows


def create_embeddings_df(spark, rows, element_type="double"):
    return table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def brute_force_duplicates(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    ids = list(range(len(matrix)))
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in ids
    ]


def rotate_to_cosine(rng, matrix, cosine):
    """Return a random unit vector per matrix row with the given cosine similarity to that row."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    orthogonal = rng.normal(size=matrix.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return (
        cosine * unit_vectors
        + math.sqrt(1 - cosine**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 64))
    matrix = np.vstack(
        [
            base,
            rotate_to_cosine(rng, base[:500], 0.9001),
            rotate_to_cosine(rng, base[500:], 0.8999),
        ]
    )
    actual = link_vectors(
        create_embeddings_df(spark, enumerate(matrix.tolist())), window=256
    ).collect()
    expected = brute_force_duplicates(matrix)
    assert all(row.n_links <= expected[row.vec_id][1] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * 1000


def test_link_counts_are_exact_for_dense_clusters_larger_than_window(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(embeddings, "CROWD_BLOCK", 100)
    rng = np.random.default_rng(2)
    tight_center, loose_center = (
        np.tile(rng.normal(size=32), (300, 1)) for _ in range(2)
    )
    clustered_vectors = [
        tight_center,
        rotate_to_cosine(rng, tight_center, 0.99),
        rotate_to_cosine(rng, tight_center[:150], 0.96),
        rotate_to_cosine(rng, loose_center, 0.955),
    ]
    matrix = rng.permutation(
        np.vstack([*clustered_vectors, rng.normal(size=(200, 32))])
    )
    result_df = link_vectors(
        create_embeddings_df(spark, enumerate(matrix.tolist())), window=64, passes=10
    )
    assert_rows(result_df, brute_force_duplicates(matrix))


def test_high_recall_in_loose_cluster_much_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CROWD_BLOCK", 200)
    rng = np.random.default_rng(3)
    # A third of the rows have a pairwise cosine similarity of about 0.82; one has many duplicates.
    cluster = 1 + math.sqrt(0.18 / 0.82) * rng.normal(size=(1500, 64))
    matrix = np.vstack(
        [cluster, np.tile(cluster[0], (250, 1)), rng.normal(size=(2750, 64))]
    )
    actual = sorted(
        link_vectors(
            create_embeddings_df(spark, enumerate(matrix.tolist())), window=16
        ).collect()
    )
    expected = brute_force_duplicates(matrix)
    assert all(row.n_links <= expected[row.vec_id][1] for row in actual)
    actual_links, expected_links = (
        sum(row[1] for row in rows[1:1500]) for rows in (actual, expected)
    )
    assert actual_links >= 0.99 * expected_links > 0
    assert (
        sum(tuple(row) == expected[row.vec_id] for row in actual[:1500]) >= 0.99 * 1500
    )
    assert list(map(tuple, actual[1500:])) == expected[1500:]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (5, [1e300, 0.0]),
        (5, [1e300, 0.0]),
        (6, [1e-300, 1e-301]),
        (7, [-1.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
    ]
    linked = [(None, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (6, 3, 5, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [7, 8, *range(10, 22)]]
    assert_rows(link_vectors(create_embeddings_df(spark, rows)), linked + singletons)


def test_empty_table(spark):
    assert link_vectors(create_embeddings_df(spark, [], "float")).count() == 0


@pytest.mark.parametrize(
    ("count", "passes"), [(0, 1), (1024, 1), (50_000, 13), (10**9, 148)]
)
def test_required_passes_grow_with_row_count(count, passes):
    assert required_passes(count, 0.9, 1024) == passes
