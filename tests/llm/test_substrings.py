"""Test repeated passage removal against a brute-force lookup of all word windows in earlier documents."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortree import session
from cohortree.llm import parcels, queries
from cohortree.llm.lempel_ziv import ReferenceBlock
from cohortree.llm.substrings import remove_repeated_passages
from cohortree.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, records


def deduplicate_by_brute_force(texts, window=50):
    seen = set()
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        windows = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed = {
            i + offset
            for i, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def normalized_records(result_df):
    return [(*counts, " ".join(split(text))) for *counts, text, _ in records(result_df)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_factors_returns_all_maximal_matches(references, text):
    block = ReferenceBlock()
    for reference in references:
        block.add(reference)
    ranges = [(a, b) for b in range(len(text) + 1) for a in range(b)]
    matches = {
        (a, b)
        for a, b in ranges
        if any(text[a:b] in reference for reference in references)
    }
    assert list(block.factors(text)) == sorted(
        (a, b) for a, b in matches if not {(a - 1, b), (a, b + 1)} & matches
    )


def test_handles_edge_case_rows_and_passages_at_threshold(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 20_000)
    unique_text = generate_text(rng, 60)
    words = split(long_text)
    quotes = [
        f"start {' '.join(words[900 : 900 + length])} end" for length in (49, 50, 51)
    ]
    texts = dict(
        enumerate(
            [
                long_text,
                *quotes,
                unique_text * 3,
                apply_random_edits(rng, long_text, 150),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            start=-3,
        )
    )
    assert_same_rows(
        normalized_records(
            remove_repeated_passages(
                create_documents_df(spark, with_edge_case_ids(texts))
            )
        ),
        deduplicate_by_brute_force(texts),
    )


def test_preserves_whitespace_in_retained_text(spark):
    texts = [
        (1, "a b c"),
        (2, " x\ty\na  b c\nz \n a b\tc "),
        (3, None),
        (4, " x  z\n"),
    ]
    spans = [{"start": 2, "stop": 5}, {"start": 6, "stop": 9}]
    expected = [
        (1, 3, 0, "a b c", []),
        (2, 9, 6, " x\ty\nz \n ", spans),
        (3, 0, 0, None, []),
        (4, 2, 0, " x  z\n", []),
    ]
    assert_same_rows(
        remove_repeated_passages(create_documents_df(spark, texts), window=3), expected
    )


@pytest.mark.parametrize(
    "window, vocabulary, relayed", [(50, 4, False), (10, 2, False), (10, 2, True)]
)
def test_handles_skewed_anchors_with_small_blocks(
    cramped, monkeypatch, window, vocabulary, relayed
):
    if relayed:
        monkeypatch.setattr(parcels, "_FAN_OUT", 2)
    rng = random.Random(1)
    lines = [generate_text(rng, length) for length in (30, 48, 70)]
    parts = [
        [
            generate_text(rng, 35, vocabulary),
            rng.choice(lines),
            generate_text(rng, 20, vocabulary),
        ]
        for _ in range(80)
    ]
    texts = dict(
        zip(
            rng.sample(range(1000), 80),
            ("".join(part) * rng.randint(1, 2) for part in parts),
        )
    )
    texts |= dict.fromkeys(range(1000, 1020), generate_text(rng, 70) + lines[2])
    result_df = remove_repeated_passages(
        create_documents_df(cramped, texts.items()), window, block_stretches=5
    )
    assert_same_rows(
        normalized_records(result_df), deduplicate_by_brute_force(texts, window)
    )


def test_plan_reuses_text_exchange_and_evaluates_udf_once(spark, small_tables, capsys):
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trimmed_df = remove_repeated_passages(
            read_table(spark, small_tables, "documents")
        ).filter("n_removed > 0")
        assert len(trimmed_df.toArrow())
        trimmed_df.explain()
    executed_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert executed_plan.count("ArrowEvalPython") == 1 and re.search(
        r"ReusedExchange \[doc_id#\d+L, text#", executed_plan
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, sample_tables):
    texts = dict(
        records(
            pq.read_table(
                f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    expected = [
        (*counts, hashlib.sha256(retained_text.encode()).hexdigest())
        for *counts, retained_text in deduplicate_by_brute_force(texts)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)
