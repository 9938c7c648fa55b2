"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Each vector is shuffled to its bucket in every hash table, and each query to the buckets it probes.
Candidates within a bucket are then ranked by exact distance. The number of probes needed for a target
recall depends on the data, so it is tuned empirically: a bounded sample of queries is answered by brute
force, and all queries then use the probe count that the sample required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import lengths_to_run_ids, rows_as_lists
from cohortree.llm.cross_polytope import CrossPolytopeHash
from cohortree.llm.frames import map_groups
from cohortree.llm.vectors import (
    as_matrix,
    count_and_width,
    select_deduplicated_vectors,
    is_valid_embedding,
)
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import top_n_per_group
from cohortree.scratch import stage
from cohortree.sources.tables import create_empty_df

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_BATCH_ROWS = 256


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the tuned number of probes per query, and the recall measured on the sample."""

    neighbours: DataFrame
    probes: int
    recall: float


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    tables: int = 10,
    bucket_rows: int = 256,
    sample_size: int = 200,
    seed: int = 0,
) -> SearchResult:
    """Find each query's `count` nearest vectors, excluding the one with the query's own `vec_id`.

    The neighbours have columns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact Euclidean
    distance). Ties are broken by the smaller id. If there are fewer than `count` candidates, all are
    returned. Every row is indexed, in buckets of about `bucket_rows` rows. The hash tables are centred on
    `sample_size` vectors, and the probe count is tuned to reach `recall` on `sample_size` queries.

    Vectors that are null, zero or have a null or non-finite component are excluded, and shorter ones are
    zero-padded. Rows with a null `vec_id` are dropped, and the rest are deduplicated by `vec_id`, keeping
    the greatest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    vectors, queries = (
        select_deduplicated_vectors(df).filter(is_valid_embedding())
        for df in (embeddings, queries)
    )
    (num_vectors, width), (num_queries, query_width) = count_and_width(
        vectors
    ), count_and_width(queries)
    if not (num_vectors and num_queries):
        return SearchResult(
            _rank_matches(create_empty_df(vectors.sparkSession, _MATCH_SCHEMA), count),
            0,
            1.0,
        )
    width = max(width, query_width)
    centre = np.median(_sample_vectors(vectors, sample_size, width)[1], axis=0)
    hashing = CrossPolytopeHash(
        centre, tables, max((num_vectors // bucket_rows).bit_length(), 4), seed
    )
    num_probes, measured_recall = _tune_probes(
        hashing, vectors, *_sample_vectors(queries, sample_size, width), count, recall
    )

    indexed = stage(_with_buckets(vectors, hashing, None))
    all_matches = create_empty_df(vectors.sparkSession, _MATCH_SCHEMA)
    probe_depth = num_probes
    while True:
        matches = stage(
            _search_buckets(
                indexed,
                stage(_with_buckets(queries, hashing, probe_depth)),
                count,
                8 * bucket_rows,
                width,
            )
        )
        all_matches = all_matches.union(matches.drop("rank"))
        completed_ids = matches.filter(F.col("rank") == count).select(
            F.col("query_id").alias("vec_id")
        )
        # Queries in sparse regions find too few candidates, so retry them with more probes.
        queries = queries.join(completed_ids, "vec_id", "left_anti")
        if probe_depth >= tables << hashing.bits or queries.isEmpty():
            return SearchResult(
                _rank_matches(all_matches, count), num_probes, measured_recall
            )
        probe_depth *= 16


def _sample_vectors(
    vectors: DataFrame, sample_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    return sample["vec_id"].to_numpy(), as_matrix(
        sample["embedding"].combine_chunks(), width
    )


def _tune_probes(
    hashing: CrossPolytopeHash,
    vectors: DataFrame,
    sample_ids: np.ndarray,
    sample: np.ndarray,
    count: int,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches `recall` on the sample, and the recall it achieves."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = as_matrix(batch["embedding"], sample.shape[1])
            yield _find_exact_neighbours(
                sample_ids, sample, batch["vec_id"].to_numpy(), candidates, count
            )

    exact_matches = F.broadcast(
        stage(_rank_matches(vectors.mapInArrow(search_partition, _MATCH_SCHEMA), count))
    )
    ground_truth = (
        vectors.join(exact_matches, "vec_id").select("query_id", "embedding").toArrow()
    )
    neighbour_buckets = hashing.keys(
        as_matrix(ground_truth["embedding"].combine_chunks(), sample.shape[1])
    )
    query_ids = ground_truth["query_id"].to_numpy()
    probes_needed = np.full(len(ground_truth), np.inf)
    probe_depth = hashing.tables
    while np.isfinite(probes_needed).sum() < recall * len(probes_needed):
        probe_depth *= 4
        for query_id, buckets in zip(sample_ids, hashing.probes(sample, probe_depth)):
            hits = (neighbour_buckets[query_ids == query_id, :, None] == buckets).any(
                axis=1
            )
            probes_needed[query_ids == query_id] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    num_probes = int(
        np.sort(probes_needed)[: int(np.ceil(recall * len(probes_needed)))].max(
            initial=hashing.tables
        )
    )
    return num_probes, 1 - float(
        (probes_needed > num_probes).sum() / max(len(probes_needed), 1)
    )


def _with_buckets(
    vectors: DataFrame, hashing: CrossPolytopeHash, num_probes: int | None
) -> DataFrame:
    """Add `is_query` and `buckets`: each vector's index buckets, or the buckets to probe if `num_probes` is set."""

    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        keys = []
        for start in range(0, len(embeddings), _BATCH_ROWS):
            matrix = as_matrix(
                embeddings[start : start + _BATCH_ROWS], len(hashing.centre)
            )
            keys.append(
                np.stack(list(hashing.probes(matrix, num_probes)))
                if num_probes
                else hashing.keys(matrix)
            )
        return rows_as_lists(np.concatenate(keys))

    return vectors.withColumns(
        {"is_query": F.lit(bool(num_probes)), "buckets": compute_buckets("embedding")}
    )


def _search_buckets(
    indexed: DataFrame, queries: DataFrame, count: int, tile_rows: int, width: int
) -> DataFrame:
    """Rank the candidates in each query's buckets, splitting skewed buckets into a vector-by-query grid of tiles."""
    entries = indexed.union(queries).select(
        "vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket")
    )
    grid_sizes = entries.groupBy("bucket").agg(
        F.expr(f"greatest(ceil(count_if(NOT is_query) / {tile_rows}), 1) AS rows"),
        F.expr(f"ceil(count_if(is_query) / {tile_rows}) AS columns"),
    )
    tiles_expr = """if(is_query,
        transform(sequence(0, rows - 1), row -> row * columns + pmod(xxhash64(vec_id), columns)),
        transform(sequence(0, columns - 1), column -> pmod(xxhash64(vec_id), rows) * columns + column))"""
    probed = join_lookup(entries, grid_sizes.filter("columns > 0"), ["bucket"])
    tiled = probed.selectExpr(*entries.columns, f"explode({tiles_expr}) AS tile")
    rerank = partial(_rerank, count=count, width=width)
    return _rank_matches(
        map_groups(
            tiled, ["bucket", "tile"], rerank, _MATCH_SCHEMA, order=["is_query"]
        ),
        count,
    )


def _rerank(
    batch: pa.RecordBatch, bounds: np.ndarray, count: int, width: int
) -> Iterator[pa.RecordBatch]:
    ids = batch["vec_id"].to_numpy()
    matrix = as_matrix(batch["embedding"], width)
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(bounds):
        query_start = stop - is_query[start:stop].sum()
        if start < query_start < stop:
            yield _find_exact_neighbours(
                ids[query_start:stop],
                matrix[query_start:stop],
                ids[start:query_start],
                matrix[start:query_start],
                count,
            )


def _find_exact_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return each query's `count` exact nearest neighbours among `vectors`.

    A matrix product bounds the distances, with a tolerance for floating-point error. Distances are then
    computed directly for the remaining candidates only, so a pair gets the same score in every bucket.
    """
    neighbour_ids = []
    scores = []
    sq_norms = (vectors**2).sum(axis=1)
    tolerance = 4 * np.finfo(float).eps * vectors.shape[1]
    kth = min(count, len(vec_ids) - 1)
    for start in range(0, len(queries), _BATCH_ROWS):
        query_batch = queries[start : start + _BATCH_ROWS]
        sq_norm_sums = (query_batch**2).sum(axis=1)[:, None] + sq_norms
        sq_distances = sq_norm_sums - 2 * query_batch @ vectors.T
        too_far = (
            sq_distances - tolerance * sq_norm_sums
            > np.partition(sq_distances + tolerance * sq_norm_sums, kth)[:, kth, None]
        )
        for query_id, query, excluded in zip(query_ids[start:], query_batch, too_far):
            candidates = np.flatnonzero(~excluded & (vec_ids != query_id))
            distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((vec_ids[candidates], distances))[:count]
            neighbour_ids.append(vec_ids[candidates[top_k]])
            scores.append(distances[top_k])
    repeated_query_ids = query_ids[
        lengths_to_run_ids([len(ids) for ids in neighbour_ids])
    ]
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, count, "rank", ["score", "vec_id"], by=["query_id"]
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
