"""Exact near-duplicate grouping using a prefix-tree similarity join on shingle sets.

Candidates come from prefix filtering: two sufficiently similar sets must share one of their rarest
tokens. Tokens with the same owner and similar frequency share a bucket (the `venue` column). Each set
has a posting in every bucket of its prefix, and the sets in a bucket are joined using a trie. Only
connectivity is needed, which keeps the cost linear for very large clusters of near duplicates: an initial
join of likely matches connects the cluster, and the exhaustive second join skips blocks that are already
connected and sets whose overlap is too small to match any other set in the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import (
    lengths_to_bounds,
    flatten,
    lengths_to_run_ids,
    run_bounds,
)
from cohortree.llm.frames import select_deduplicated_texts, map_groups
from cohortree.llm.prefix_tree import PrefixTree
from cohortree.llm.shingles import build_weighted_sets
from cohortree.operators.components import connected_components
from cohortree.operators.joins import join_lookup
from cohortree.scratch import stage

_TOKENS_PER_SET = 256
"""Number of tokens that count as one additional set when sizing a block."""


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_sets: int = 512,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component.

    Two documents are connected when the Jaccard similarity of their shingle sets is at least `threshold`.
    Words are split on ASCII whitespace, and A-Z are lowercased. Each trie holds about two blocks of
    `block_sets` sets; this setting does not affect the result.

    Texts are not truncated. A text with too few words forms a single shingle; a text that is null or has
    no words has no shingles and matches nothing. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the greatest text. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator()
    sizes, sets = build_weighted_sets(
        select_deduplicated_texts(documents), shingle_words
    )
    candidates, duplicate_edges = _find_candidates(sets, ratio)
    distinct_sets = candidates.join(
        duplicate_edges.select(F.col("b").alias("doc_id")), "doc_id", "left_anti"
    )
    postings = stage(_filter_candidate_postings(distinct_sets))

    initial_edges = _join_tiles(
        _build_initial_tiles(postings, block_sets), candidates, ratio
    )
    initial_components = connected_components(
        initial_edges.union(duplicate_edges).withColumn("place", F.col("a"))
    )
    remaining_edges = _join_tiles(
        _build_remaining_tiles(
            stage(_with_component(postings, initial_components)), block_sets
        ),
        candidates,
        ratio,
    )
    edges = initial_components.select(
        F.col("component").alias("a"), F.col("node").alias("b")
    ).union(remaining_edges)
    components = connected_components(edges.withColumn("place", F.col("a")))
    return _with_component(sizes, components).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def _find_candidates(sets: DataFrame, ratio: Fraction) -> tuple[DataFrame, DataFrame]:
    """Return the candidate sets with their postings (`visits`), and the edges between exact duplicates.

    A candidate has enough shared tokens to reach the threshold. Each edge runs from the smallest id `a`
    in a group of identical sets to another member `b`.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    with_shared_weight = sets.selectExpr(
        "*", "aggregate(tokens.weight, 0L, (a, b) -> a + b) AS shared"
    )
    # A token is in the prefix if the weight from that token onward (`rest`) can still reach the required overlap.
    # Overlap is at most the mean of both `rest` values, so a pair's slacks must sum to >= 0 in its first common bucket.
    bucket_expr = "xxhash64(t.owner, int(log2(t.frequency)))"
    slack_expr = f"seen.rest * {numerator + denominator} - size * {2 * numerator}"
    postings_expr = f"""aggregate(
        tokens,
        struct(shared AS rest, CAST(array() AS array<struct<venue: long, slack: long>>) AS visits),
        (seen, t) -> named_struct('rest', seen.rest - t.weight, 'visits', if(
            seen.rest * {denominator} < size * {numerator} OR array_contains(seen.visits.venue, {bucket_expr}),
            seen.visits,
            array_append(seen.visits, named_struct('venue', {bucket_expr}, 'slack', {slack_expr}))))
    ).visits"""
    candidates = stage(
        with_shared_weight.filter(
            f"shared * {denominator} >= size * {numerator}"
        ).selectExpr(
            "doc_id",
            "size",
            "transform(tokens, t -> struct(t.frequency, t.token, t.weight)) AS tokens",
            f"1 + size(tokens) / {_TOKENS_PER_SET} AS load",
            f"{postings_expr} AS visits",
            "aggregate(tokens, 0d, (sum, t) -> sum + double(t.weight) * t.frequency) / size AS typicality",
            "struct(if(shared = size, tokens[0].owner, doc_id) AS near, xxhash64(size, tokens) AS hash) AS content",
        )
    )
    duplicate_groups = (
        candidates.groupBy("content")
        .agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = candidates.select("content", F.col("doc_id").alias("b"))
    return candidates, join_lookup(members, duplicate_groups, ["content"]).filter(
        "a != b"
    ).select("a", "b")


def _filter_candidate_postings(sets: DataFrame) -> DataFrame:
    """Return the postings that could produce a match, each with its bucket's posting count (`visitors`)."""
    postings = stage(sets.select("doc_id", "load", "typicality", F.inline("visits")))
    bucket_stats = postings.groupBy("venue").agg(
        F.max("slack").alias("most_slack"), F.count("*").alias("visitors")
    )
    candidate_postings = join_lookup(
        postings, bucket_stats.filter("visitors > 1"), ["venue"]
    ).filter("slack + most_slack >= 0")
    return candidate_postings.drop("slack", "most_slack")


def _build_initial_tiles(postings: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set to tiles in its largest bucket only.

    If a bucket needs several tiles, each set is hashed to up to two of them and the most typical set is
    replicated to all. This connects the tiles even if the other sets are similar only to that one.
    """
    largest_bucket = F.max(F.struct("visitors", "venue", "load", "typicality")).alias(
        "visit"
    )
    assignments = stage(
        postings.groupBy("doc_id").agg(largest_bucket).select("doc_id", "visit.*")
    )
    bucket_stats = assignments.groupBy("venue").agg(
        F.ceil(F.sum("load") / block_sets).alias("blocks"),
        F.max_by("doc_id", "typicality").alias("hub"),
    )
    hashed_tiles = F.array_distinct(
        F.array(
            *[F.pmod(F.xxhash64("doc_id", F.lit(salt)), "blocks") for salt in range(2)]
        )
    )
    tiles = F.when(
        F.col("doc_id") == F.col("hub"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(hashed_tiles)
    return join_lookup(assignments, bucket_stats, ["venue"]).select(
        "doc_id",
        F.col("doc_id").alias("component"),
        "venue",
        F.explode(tiles).alias("tile"),
    )


def _build_remaining_tiles(postings: DataFrame, block_sets: int) -> DataFrame:
    """Build tiles that cover every pair of sets in a bucket, except pairs within its largest `component`."""
    component_loads = postings.groupBy("venue", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("venue").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil(F.max("load") / block_sets).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_sets).alias("other_blocks"),
    )
    block_expr = """if(component = main,
        other_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), other_blocks))"""
    partners_expr = (
        "sequence(0, other_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    return (
        join_lookup(postings, bucket_stats.filter("other_blocks > 0"), ["venue"])
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .filter("block != partner")
        .withColumn(
            "tile",
            F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
        )
        .select("doc_id", "component", "venue", "tile")
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Run the similarity join in each tile and return edges (`a`, `b`) spanning the components it connects."""
    rows = tiles.join(sets, "doc_id").select(
        "venue", "tile", "component", "size", "tokens"
    )
    return map_groups(
        rows,
        ["venue", "tile"],
        partial(_link_similar_sets, ratio=ratio),
        "a long, b long",
    )


def _link_similar_sets(
    batch: pa.RecordBatch, tile_bounds: np.ndarray, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    tokens, lengths = flatten(batch["tokens"])
    frequencies, token_ids, weights = (
        tokens.field(name).to_numpy() for name in ("frequency", "token", "weight")
    )
    old_labels = batch["component"].to_numpy()
    sizes = batch["size"].to_numpy()
    bounds = lengths_to_bounds(lengths)
    new_labels = old_labels.copy()
    for start, stop in pairwise(tile_bounds):
        token_slice = slice(bounds[start], bounds[stop])
        order = np.lexsort((token_ids[token_slice], frequencies[token_slice]))
        runs = run_bounds(token_ids[token_slice][order])
        ranks = np.empty_like(order)
        ranks[order] = lengths_to_run_ids(np.diff(runs))
        sets = np.split(ranks, bounds[start + 1 : stop] - bounds[start])
        tree = PrefixTree(
            sets, weights[token_slice][order[runs[:-1]]], sizes[start:stop]
        )
        new_labels[start:stop] = tree.connect(old_labels[start:stop], ratio)
    yield pa.record_batch(
        {
            "a": new_labels[new_labels != old_labels],
            "b": old_labels[new_labels != old_labels],
        }
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
