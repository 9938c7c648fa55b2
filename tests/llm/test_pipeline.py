"""Test each pipeline stage on synthetic cases, edge-case rows and empty input."""

import random
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from cohortree.scratch import stage
from cohortree.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split,
    with_colliding_columns,
    with_edge_case_ids,
)
from tests.support import records


def sorted_doc_ids(docs_df):
    return sorted(doc_id for (doc_id,) in records(docs_df.select("doc_id")))


def test_quality_stage_drops_low_quality_and_keeps_clean_documents(
    spark, sample_tables
):
    edge_case_df = create_documents_df(
        spark, with_edge_case_ids(dict(enumerate(EDGE_CASE_TEXTS, start=-100)))
    )
    docs_df = with_colliding_columns(
        read_table(spark, sample_tables, "documents")
    ).union(edge_case_df)
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, docs_df.union(docs_df.where("doc_id < 9")), sample_tables
    )
    ids = sorted_doc_ids(filtered_df)
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet")
    retention_rates = labels["doc_id"].isin(ids).groupby(labels["quality"]).mean()
    assert (
        filtered_df.columns == docs_df.columns
        and len(set(ids)) == len(ids)
        and min(ids) > -98
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_downstream_stages_deduplicate_trim_mix_and_pack(spark, small_tables):
    rng = random.Random(0)
    first, second, unique_text = (generate_text(rng, 200) for _ in range(3))
    quote = " ".join(split(first)[20:90])
    texts = [
        first,
        second,
        first,
        apply_random_edits(rng, second, 2),
        f"{unique_text}{quote}",
        quote,
    ]
    docs_df = create_documents_df(
        spark, with_edge_case_ids(dict(enumerate([*texts, *EDGE_CASE_TEXTS])))
    )
    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES[1:]:
        results.append(stage(transform(spark, results[-1], small_tables)))
    _, deduplicated_df, trimmed_df, mixed_df, packed_df = results

    assert (
        deduplicated_df.dtypes == trimmed_df.dtypes == mixed_df.dtypes == docs_df.dtypes
    )
    assert sorted_doc_ids(deduplicated_df) == [0, 1, *range(4, 14)]
    assert dict(records(trimmed_df.select("doc_id", "text"))) == {
        0: first,
        1: second,
        4: unique_text,
    } | dict(enumerate(EDGE_CASE_TEXTS, 6))
    assert trimmed_df.where("n_chars != length(text)").isEmpty()
    assert (
        sorted_doc_ids(mixed_df)
        == sorted_doc_ids(packed_df.where("piece = 0"))
        == [0, 1, 4, *range(9, 14)]
    )


def test_packs_every_copy_of_upsampled_documents(spark, small_tables):
    docs_df = create_documents_df(
        spark, [(0, "rare", "a"), *((doc_id, "common", "b") for doc_id in range(1, 7))]
    )
    mixed_df = stage(corpus_pipeline.mix_to_weights(spark, docs_df, small_tables))
    assert Counter(records(mixed_df.select("text"))) == {("rare",): 3, ("common",): 4}
    assert sorted_doc_ids(
        corpus_pipeline.pack_sequences(spark, mixed_df, small_tables)
    ) == sorted_doc_ids(mixed_df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, small_tables, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, []), small_tables
    ).isEmpty()


def test_end_to_end_run_packs_sequences_near_capacity(spark, small_tables):
    sequence_lengths = (
        corpus_pipeline.run(spark, small_tables)
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 2000
