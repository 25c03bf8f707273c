"""Tests comparing binary quantization and approximate search with exact cosine similarity."""

import math

import numpy as np
import pytest

from snapmart.llm.embedding_dedup import (
    SearchConfig,
    encode,
    cosine_estimators,
    near_duplicate_vectors,
)
from tests.costs import counting_rows
from tests.llm import brute
from tests.llm.corpora import add_conflicting_columns
from tests.support import table, collect_sorted_tuples


def make_embeddings_df(spark, rows, element_type="float"):
    return add_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>, label int", rows)
    )


def rotate_to_cosines(unit_vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to `unit_vectors`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.93])
def test_cosine_estimates_are_unbiased(cosine):
    rng = np.random.default_rng(0)
    unit_vector = random_unit_vectors(1, rng)
    pair = np.vstack([unit_vector, 7 * rotate_to_cosines(unit_vector, cosine, rng)])
    estimates = [
        a[0] @ b[1]
        for a, b in (cosine_estimators(encode(pair, seed)) for seed in range(400))
    ]
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)


@pytest.mark.parametrize("cell_rows", [4096, 16])
def test_high_recall_and_no_false_positives_near_threshold(spark, cell_rows):
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(1000, rng)
    cosines = rng.uniform(0.92, 0.94, (1000, 1))
    vectors = np.vstack([originals, rotate_to_cosines(originals, cosines, rng)]).astype(
        np.float32
    )
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            make_embeddings_df(spark, rows), SearchConfig(cell_rows=cell_rows)
        )
    )
    expected = brute.near_duplicate_vectors(vectors, np.arange(2000) % 2, 0.93)
    matches = {(vec_id, component) for vec_id, degree, component, _ in actual if degree}
    expected_matches = {
        (vec_id, component) for vec_id, component, degree in expected if degree
    }
    assert (
        matches <= expected_matches
        and len(matches) >= 0.98 * len(expected_matches) > 800
    )


@pytest.mark.parametrize("centres", [0, 256])
def test_counts_each_edge_once_when_dense_cluster_overflows_cells(
    spark, monkeypatch, centres
):
    monkeypatch.setattr("snapmart.llm.embedding_dedup._MOST_CENTRES", centres)
    rng = np.random.default_rng(2)
    cosines = np.array([[0.999]] * 299 + [[0.98]])
    cluster = rotate_to_cosines(
        np.repeat(random_unit_vectors(1, rng), 300, axis=0), cosines, rng
    )
    vectors = np.vstack([cluster, cluster[:50], random_unit_vectors(400, rng)]).astype(
        np.float32
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), SearchConfig(cell_rows=32)
    )
    expected = brute.near_duplicate_vectors(vectors, np.zeros(len(vectors)), 0.93)
    assert (
        collect_sorted_tuples(result_df, "vec_id", "component_id", "n_links")
        == expected
    )


def test_shuffled_rows_scale_linearly_with_dense_cluster_size(spark, many_partitions):
    def count_shuffled_rows(size):
        rng = np.random.default_rng(3)
        cluster = rotate_to_cosines(
            np.repeat(random_unit_vectors(1, rng), size, axis=0), 0.995, rng
        )
        input_df = make_embeddings_df(
            spark, [(n, vector.tolist(), 0) for n, vector in enumerate(cluster)]
        )
        with counting_rows(spark) as row_counts:
            result_df = near_duplicate_vectors(input_df, SearchConfig(cell_rows=64))
        assert set(collect_sorted_tuples(result_df, "n_links", "component_id")) == {
            (size - 1, 0)
        }
        return row_counts["shuffled"]

    assert count_shuffled_rows(8000) < 6 * count_shuffled_rows(2000)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [1.0] * 1500, 1)]
    duplicates = [(30, [1.0, 0.0], 1)] * 2 + [
        (31, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    assert collect_sorted_tuples(
        near_duplicate_vectors(make_embeddings_df(spark, rows + duplicates, "double"))
    ) == [
        (None, 3, 30, False),
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in rows],
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
