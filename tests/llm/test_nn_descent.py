import math

import numpy as np
import pyarrow as pa
import pytest

from jobmill.llm.cosine_kernels import leaf_codes
from jobmill.llm.nn_descent import NNDescentConfig, find_near_duplicates
from tests.comparison import collect_rows
from tests.llm.corpus import find_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def compute_exact_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def search(spark, workspace, vectors, config):
    return find_near_duplicates(
        table(spark, list(enumerate(vectors.tolist())), SCHEMA), workspace, config
    )


def test_dense_clusters_match_brute_force(spark, workspace):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(60, 32))
    near_duplicates = base_vectors[0] + rng.normal(0, 0.02, (90, 32))
    outer_neighbours = base_vectors[0] + rng.normal(0, 0.35, (10, 32))
    loose_cluster = base_vectors[1] + rng.normal(0, 0.3, (50, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            outer_neighbours,
            loose_cluster,
            np.tile(loose_cluster[0], (100, 1)),
        ]
    )
    result = search(
        spark,
        workspace,
        vectors,
        NNDescentConfig(neighbours=4, leaf_rows=24, min_recall=1, tolerance=1),
    )

    adjacency = compute_exact_adjacency(vectors)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]
    assert collect_rows(result.vectors, *RESULT_COLUMNS) == expected
    assert result.links.count() < 90 * 89


def test_near_duplicates_are_counted_without_materialising_all_pairs(spark, workspace):
    """Most pairwise angles exceed half the threshold angle, but every vector is within that half-angle of the centroid."""
    vectors = 1 + np.random.default_rng(3).normal(0, 0.17, (400, 128))
    result = search(spark, workspace, vectors, NNDescentConfig())
    assert (compute_exact_adjacency(vectors).sum(axis=1) == 399).all()
    assert collect_rows(result.vectors, *RESULT_COLUMNS) == [
        (vec_id, 399, 0, vec_id == 0) for vec_id in range(400)
    ]
    assert result.links.count() < 400 * 399 / 20


def test_nn_descent_finds_links_missed_by_single_tree(spark, workspace):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 4)) @ np.linalg.qr(rng.normal(size=(16, 4))).Q.T
    result = search(
        spark,
        workspace,
        vectors,
        NNDescentConfig(trees=2, leaf_rows=16, max_sweeps=1, min_recall=0.97),
    )
    counts = np.array(
        [count for _, count in collect_rows(result.vectors, "vec_id", "n_links")]
    )
    true_counts = compute_exact_adjacency(vectors).sum(axis=1)
    assert (counts <= true_counts).all()
    assert result.recall == pytest.approx(
        np.mean(counts[true_counts > 0] / true_counts[true_counts > 0])
    )


def test_failed_recall_audit_raises(spark, workspace):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 64)), 2, axis=0) + rng.normal(
        0, 0.25, (200, 64)
    )
    with pytest.raises(RuntimeError, match="Recall"):
        search(
            spark,
            workspace,
            vectors,
            NNDescentConfig(trees=1, leaf_rows=2, max_sweeps=1),
        )


def make_pairs_with_cosine(cosine, count):
    planes = np.linalg.qr(np.random.default_rng(4).normal(size=(count, 64, 2))).Q
    return planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]


def test_recall_audit_continues_until_rare_missed_links_are_detected(spark, workspace):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.901, 4),
            np.random.default_rng(5).normal(size=(192, 64)),
        ]
    )
    with pytest.raises(RuntimeError, match="Recall"):
        search(
            spark,
            workspace,
            vectors,
            NNDescentConfig(trees=1, leaf_rows=2, audit_probes=10, max_sweeps=1),
        )


def test_recall_is_none_without_links(spark, workspace):
    result = search(spark, workspace, np.eye(12), NNDescentConfig(audit_probes=4))
    assert result.recall is None
    assert collect_rows(result.vectors, *RESULT_COLUMNS) == [
        (vec_id, 0, vec_id, True) for vec_id in range(12)
    ]


@pytest.mark.parametrize("depth", [7, 15, 18])
def test_pairs_at_threshold_share_a_leaf_at_any_depth(depth):
    num_trees = NNDescentConfig().trees_at(depth)
    left_codes, right_codes = (
        leaf_codes(pa.array(vectors.tolist()), {}, num_trees, depth, [0])
        for vectors in make_pairs_with_cosine(0.9, 3000)
    )
    assert (
        np.equal(left_codes.to_pylist(), right_codes.to_pylist()).any(axis=1).mean()
        > 0.995
    )


def test_handles_invalid_and_edge_case_vectors(spark, workspace):
    def make_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = [
        (1, [1e200, 0.0, 0.0]),
        (2, make_vector(0.9 + 1e-9)),
        (3, make_vector(0.9 - 1e-9)),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [(None, [2.0, 0.0]), *enumerate(invalid_vectors, 10)]
    assert collect_rows(
        find_near_duplicates(table(spark, rows, SCHEMA), workspace).vectors,
        *RESULT_COLUMNS
    ) == [
        (None, 2, 4, False),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 17)),
    ]


def test_empty_input_returns_no_rows(spark, workspace):
    assert find_near_duplicates(table(spark, [], SCHEMA), workspace).vectors.isEmpty()
