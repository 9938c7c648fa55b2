"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents. Rounding these
independently would accumulate random error against the target. Instead, expected word counts are
transferred between pairs of documents with fractional copy counts until one count is an integer. This
preserves each document's expectation and the pair's exact total. Sampling runs over a tree: each node
passes its remaining fractional document to its parent, until at most one is left per source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import chunk_text_batches
from cohortree.llm.frames import select_deduplicated_texts, map_groups, uniform
from cohortree.llm.words import Words
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import number_rows, preceding_sum, with_running
from cohortree.scratch import stage

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a non-negative `weight` column to a DataFrame with one row per `source`."""

_COLUMNS = ["doc_id", "source", "size", "source_size", "target"]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to `default`."""
    weight_map = F.create_map(
        *[
            F.lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            "rank",
            ["unnamed", "source"],
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    most_copies: int = 3,
    fan_in: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` of each document for a mix of `share` times the total word count.

    Also returns each document's `source` and `size` in words, and its source's `source_size` and
    `target`. Targets are proportional to the weights but capped at `most_copies` times the source size,
    with the excess redistributed to other sources. Each source is within half a document of its target.
    The result is deterministic for the same rows and arguments. `fan_in` is the approximate number of
    documents per tree node.

    A null source is treated like any other. A text that is null or has no words gets size 0 and no
    copies. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the
    greatest text. Other columns are ignored. Empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError(f"at least two documents must meet in a node, not {fan_in}")
    texts = select_deduplicated_texts(documents, "source")
    doc_sizes = stage(
        texts.mapInArrow(_count_words, "doc_id long, source string, size long")
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    sources = stage(_with_targets(stage(weighting(source_totals)), share, most_copies))
    max_source_docs = sources.agg(F.max("members")).first()[0] or 0

    join_key = F.struct("source").alias("name")
    expected_copies = F.expr(
        f"if(size > 0, least(target / source_size, {most_copies}), 0d)"
    )
    pending = join_lookup(
        doc_sizes.select("*", join_key),
        sources.select(join_key, "source_size", "target", "members"),
        ["name"],
    )
    pending = pending.select(*_COLUMNS, "members", expected_copies.alias("copies"))
    resolved = []
    span = 1
    while span < max_source_docs:
        span *= fan_in
        sampled = stage(_sample_level(pending, span, seed))
        resolved.append(sampled.filter("copies = floor(copies)"))
        pending = sampled.filter("copies != floor(copies)")
    combined = reduce(DataFrame.union, resolved, pending)
    return combined.select(*_COLUMNS, F.round("copies").cast("int").alias("copies"))


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document according to its `copies` in `mix`, keeping all document columns."""
    repeated_ids = mix.select(
        "doc_id", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("doc_id")
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(repeated_ids, "doc_id")
        .select("row.*")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "size", pa.array(Words(batch["text"]).counts)
        )


def _with_targets(sources: DataFrame, share: float, most_copies: int) -> DataFrame:
    """Add each source's `target` word count using the water-filling algorithm.

    Sources reach their cap in order of size divided by weight. Assuming that the first k are capped gives
    a lower bound on the fill level of the rest, so the true level is the maximum over all k.
    """
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    cap = F.col("source_size") * float(most_copies)
    weighted = sources.filter("weight > 0").withColumn("depth", cap / F.col("weight"))
    ordered = with_running(
        weighted,
        ["depth", "source"],
        held=preceding_sum(cap),
        used=preceding_sum(F.col("weight")),
    )
    fill_level = ordered.agg(
        F.max(
            F.try_divide(
                share * total_words - F.col("held"), total_weight - F.col("used")
            )
        )
    ).first()[0]
    return sources.withColumn(
        "target", F.least(cap, F.col("weight") * (fill_level or 0.0))
    )


def _sample_level(pending: DataFrame, span: int, seed: int) -> DataFrame:
    """Run pivotal sampling on one tree level, where each node covers about `span` original documents."""
    node = F.floor(uniform(seed, "doc_id") * F.ceil(F.col("members") / span))
    assigned = pending.withColumns(
        {
            "origin": F.xxhash64("source"),
            "node": node,
            "draw": uniform(seed, "doc_id", F.lit(span)),
        }
    )
    # Process large documents first so that the one left with a fractional count tends to be small.
    sampled = map_groups(
        assigned,
        ["origin", "node"],
        _sample_nodes,
        assigned.schema.toDDL(),
        [F.desc("size"), "doc_id"],
    )
    return sampled.select(pending.columns)


def _sample_nodes(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    fractions, integer_parts = np.modf(batch["copies"].to_numpy())
    sizes = batch["size"].to_numpy()
    draws = batch["draw"].to_numpy()
    for node in (slice(*node_bounds) for node_bounds in pairwise(bounds)):
        fractions[node] = pivotal_sample(
            fractions[node].tolist(), sizes[node].tolist(), draws[node].tolist()
        )
    yield batch.set_column(
        batch.schema.get_field_index("copies"),
        "copies",
        pa.array(integer_parts + fractions),
    )


def pivotal_sample(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving expectations and the size-weighted sum."""
    probs, pivot = list(probs), None
    for i, prob in enumerate(probs):
        if not 0 < prob < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + prob * sizes[i]
        upper = min(total_mass, sizes[pivot])
        lower = max(total_mass - sizes[i], 0)
        receiver, donor = (
            (pivot, i)
            if draws[i] * (upper - lower) < pivot_mass - lower
            else (i, pivot)
        )
        receiver_mass = min(total_mass, sizes[receiver])
        probs[receiver], probs[donor] = receiver_mass / sizes[receiver], min(
            (total_mass - receiver_mass) / sizes[donor], 1.0
        )
        pivot = next((j for j in (receiver, donor) if 0 < probs[j] < 1), None)
    return probs
