"""LSH search achieves at least 90% recall and reports exact distances."""

import math

import numpy as np
import pytest

from gatebook.llm import neighbours
from gatebook.llm.neighbours import find_nearest_neighbours
from gatebook.llm.queries import embedding_neighbours, read_table
from gatebook.llm.stable_hashing import HashTables, fit_tables
from tests.llm.support import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
CONFLICTING_COLUMNS = ["cell", "buckets", "score", "asks", "rank"]


def compute_recall(result_df, vectors, query_ids, k=10):
    """Validate the result's ranks and distances, and return recall@k against brute force."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, n + 1) for q in sorted(query_ids) for n in range(k)
    ]
    for start in range(0, len(rows), k):
        top_k = rows[start : start + k]
        distances = dict(
            zip(ids, np.linalg.norm(matrix - vectors[top_k[0].query_id], axis=1))
        )
        del distances[top_k[0].query_id]
        assert all(
            row.score == pytest.approx(distances[row.vec_id], 1e-12) for row in top_k
        )
        assert top_k == sorted(top_k, key=lambda row: (row.score, row.vec_id))
        expected_ids = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:k]
        hits += len({row.vec_id for row in top_k} & set(expected_ids))
    return hits / len(rows)


def make_clustered_vectors(rng, count):
    return rng.normal(size=(count // 30, 16)).repeat(30, 0) + 0.1 * rng.normal(
        size=(count, 16)
    )


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(3000, 16))
    tables = HashTables.drawn(2, 10, 16, 3.0)
    probes = tables.probe_sequences(queries)
    neighbour_buckets = tables.buckets(queries + rng.normal(size=queries.shape) / 4)
    hit_rate = (probes == neighbour_buckets[..., None]).mean(axis=(0, 1))
    assert np.array_equal(probes[..., 0], tables.buckets(queries))
    assert len(set(probes[0].ravel())) == probes[0].size
    assert (
        hit_rate[0]
        > hit_rate[1:8].mean()
        > hit_rate[8:32].mean()
        > hit_rate[32:].mean()
        > 0
    )


def test_fitted_tables_probe_small_fraction_of_clustered_data():
    vectors = make_clustered_vectors(np.random.default_rng(1), 6000)
    tables = fit_tables(vectors[::30], vectors[1::30], 6, 0.97)
    buckets = tables.buckets(vectors)
    probe_sequences = tables.probe_sequences(vectors[5::300])
    probed_fractions = [
        np.isin(buckets, probes).any(axis=1).mean() for probes in probe_sequences
    ]
    assert np.mean(probed_fractions) < 0.02


def test_skewed_cells_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 16 * 40)
    rng = np.random.default_rng(2)
    matrix = make_clustered_vectors(rng, 1500)
    matrix[:300] = matrix[0]
    matrix[300:800] = matrix[300] + 1e-3 * rng.normal(size=(500, 16))
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), tuning_queries=60
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 5)) >= 0.9


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0]),
        (2, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [4.0, 4.0]),
        (4, [9.0, 9.0]),
        (5, [1e6, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows = table(spark, rows, VECTORS_SCHEMA, CONFLICTING_COLUMNS)
    result_df = find_nearest_neighbours(rows, rows.filter("vec_id = 1 OR vec_id >= 10"))
    expected = [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, 5.0), (1, 4, 5, 999_999.0)]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    one_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, one_row_df).count()
        == find_nearest_neighbours(one_row_df, empty_df).count()
        == 0
    )


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(embedding_neighbours(spark, data_dir), vectors, query_ids) >= 0.9
    )
