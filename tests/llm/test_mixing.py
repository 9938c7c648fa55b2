"""Test source mixing targets against iterative redistribution, and check dependent rounding invariants."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortree.llm import queries
from cohortree.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    pivotal_sample,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text, split
from tests.support import assert_same_rows, records


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining = (
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)},
        {},
        sum(sizes.values()),
    )
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(mix_df, rows):
    lengths = {doc_id: len(split(text)) for doc_id, text, _ in rows}
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += lengths[doc_id]
    targets = compute_redistributed_targets(sizes)
    actual = records(
        mix_df.select("doc_id", "source", "size", "source_size", "target", "copies")
    )
    expected = [
        (doc_id, source, lengths[doc_id], sizes[source], float(targets[source]))
        for doc_id, _, source in rows
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for _, source, size, _, target, copies in actual:
        assert copies <= 3 and (
            abs(copies - target / sizes[source]) < 1 if size else copies == 0
        )
        sampled_sizes[source] += size * copies
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row[2] for row in actual if row[1] == source) / 2 + 1e-6
        )


def test_pivotal_sampling_preserves_weighted_sum_and_expected_values():
    probabilities = [0.2, 0.9, 0.0, 0.5, 0.35, 0.7]
    sizes = [7, 1, 4, 30, 2, 11]
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [
            pivotal_sample(probabilities, sizes, rng.random(6).tolist())
            for _ in range(20_000)
        ]
    )
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()
    assert np.allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.012)


def test_handles_skewed_source_and_edge_case_rows_with_small_fan_in(cramped):
    rng = random.Random(0)
    sources = ["hot"] * 12 + [None, None, "", "Z", "\uffff", "𠮷"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
    ]
    rows = [
        (doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ] + [(-1, None, "mute"), (-2, "a", "tiny")]
    docs_df = create_documents_df(cramped, [*rows, rows[20], (None, "no id", "hot")])
    mix_df = mix_sources(docs_df, cyclic_weights([5, 2, 1]), fan_in=8)
    assert_meets_targets(mix_df, rows)
    assert_same_rows(
        mix_df, mix_sources(docs_df.repartition(3), cyclic_weights([5, 2, 1]), fan_in=8)
    )


def test_caps_unreachable_target_with_named_weights(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b", "wanted"), (2, "c d e f g h", "other"), (3, "i", None)]
    )
    mix_df = mix_sources(
        docs_df, named_weights({"wanted": 1}), share=2.0, most_copies=4
    )
    assert_same_rows(
        mix_df.select("doc_id", "target", "copies"),
        [(1, 8.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), cyclic_weights([1])).isEmpty()


def test_source_mix_query_meets_targets(spark, sample_tables):
    rows = records(
        pq.read_table(
            f"{sample_tables}/documents.parquet", columns=["doc_id", "text", "source"]
        )
    )
    mix_df = queries.source_mix(spark, sample_tables)
    assert_meets_targets(mix_df, rows)
    assert mix_df.filter("taken != size * copies").isEmpty()
