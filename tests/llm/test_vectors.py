"""Test nearest-neighbour search and embedding near-duplicate detection against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortree.llm import queries
from cohortree.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from cohortree.llm.embedding_dedup import find_embedding_duplicates
from cohortree.llm.neighbours import find_nearest_neighbours
from tests.llm.corpora import (
    find_components,
    with_colliding_columns,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, make_df, records

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def embeddings(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def read_matrix(folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    return np.array(table["embedding"].to_pylist())


def validate_and_compute_recall(results, matrix, query_ids):
    """Validate the ranks and scores, then return recall@10."""
    results, hits = sorted(records(results)), 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [
            (score, vec_id) for _, _, vec_id, score in results[10 * i : 10 * i + 10]
        ]
        assert neighbours == sorted(set(neighbours))
        assert [score for score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id in neighbours], rel=1e-12
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(results)


def duplicates_by_brute_force(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    group_ids = find_components(
        range(len(matrix)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return [
        (
            vec_id,
            int(is_similar[vec_id].sum()) - 1,
            group_ids[vec_id],
            group_ids[vec_id] == vec_id,
        )
        for vec_id in group_ids
    ]


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_probes_start_at_query_buckets_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(5, 6))
    hasher = CrossPolytopeHash(np.zeros(6), 3, 9, seed=0)
    for query_buckets, all_probes, top_probes in zip(
        hasher.keys(vectors), hasher.probes(vectors, 10**6), hasher.probes(vectors, 20)
    ):
        assert set(all_probes[:3]) == set(query_buckets) and sorted(all_probes) == list(
            range(3 * 2**9)
        )
        assert top_probes.tolist() == all_probes[:20].tolist()


def test_nearest_vectors_query_meets_recall_target(spark, large_tables):
    matrix = read_matrix(large_tables)
    assert (
        validate_and_compute_recall(
            queries.nearest_vectors(spark, large_tables),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_tuning_sample_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = 50 + rng.normal(size=(60, 24)).repeat(50, axis=0) * rng.uniform(
        0.5, 3, (3000, 1)
    )
    matrix += 0.3 * rng.normal(size=matrix.shape)
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    search = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), bucket_rows=8, sample_size=50
    )
    assert search.recall >= 0.97 and search.probes < 100
    assert (
        validate_and_compute_recall(search.neighbours, matrix, range(0, 3000, 10))
        >= 0.9
    )


def test_searches_skewed_bucket_exhaustively(cramped):
    matrix = np.random.default_rng(2).normal(size=(450, 8))
    matrix[::3] = matrix[0]
    vectors_df = embeddings(cramped, enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), bucket_rows=4, tables=3
    ).neighbours
    assert validate_and_compute_recall(neighbours_df, matrix, range(0, 450, 3)) == 1


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_vectors(spark):
    vectors = dict(
        enumerate([[3.0, 0.0], [-3.0], [0.0, 4.0], [0.0, -4.0], *INVALID_VECTORS])
    )
    vectors_df = embeddings(spark, with_edge_case_ids(vectors))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    ).neighbours
    assert_same_rows(neighbours_df, [(0, 1, 2, 5.0), (0, 2, 3, 5.0), (0, 3, 1, 6.0)])


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).neighbours.isEmpty()
    assert_same_rows(
        find_embedding_duplicates(vectors_df), [(0, 0, 0, True)] * len(rows)
    )


def test_handles_clusters_chains_and_exact_duplicates_with_small_blocks(cramped):
    rng = np.random.default_rng(3)
    angles = np.arange(12)[:, None] * math.acos(0.9001)
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(70, 16))
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    below_threshold_pair = (
        np.eye(16)[2],
        0.8999 * np.eye(16)[2] + math.sqrt(1 - 0.8999**2) * np.eye(16)[3],
    )
    copies = cluster[:3].repeat(9, axis=0)
    unrelated = rng.normal(size=(60, 16))
    matrix = rng.permutation(
        np.vstack([cluster, copies, 7 * chain, below_threshold_pair, unrelated])
    )
    result_df = find_embedding_duplicates(
        embeddings(cramped, enumerate(matrix.tolist())), miss=1e-6, bucket_rows=12
    )
    assert_same_rows(result_df, duplicates_by_brute_force(matrix))


def test_invalid_vectors_have_no_duplicates(spark):
    vectors = dict(
        enumerate(
            [[1.0, 0.1], [1e300], [1e-300, 0.0], *INVALID_VECTORS, *INVALID_VECTORS]
        )
    )
    expected = [
        (vec_id, 2, 0, vec_id == 0) if vec_id < 3 else (vec_id, 0, vec_id, True)
        for vec_id in vectors
    ]
    assert_same_rows(
        find_embedding_duplicates(embeddings(spark, with_edge_case_ids(vectors))),
        expected,
    )


def test_duplicate_vectors_query_matches_brute_force(spark, sample_tables):
    expected = duplicates_by_brute_force(read_matrix(sample_tables))
    assert_same_rows(queries.duplicate_vectors(spark, sample_tables), expected)
