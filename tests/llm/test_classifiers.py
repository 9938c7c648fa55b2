"""Tests for the quality and toxicity models, including evaluation on held-out labels."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from cohortree.llm import gru, queries
from cohortree.llm.quality import resample_by_importance, find_best_threshold
from cohortree.llm.toxicity import fit_toxicity, score_toxicity
from cohortree.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, make_df, records


def labels(spark, rows, label_column):
    return with_colliding_columns(
        make_df(spark, rows, f"doc_id long, {label_column} int")
    )


def join_labels(df, folder):
    return df.toPandas().merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")


def test_quality_of_held_out_documents(spark, large_tables):
    train_labels_df = read_table(spark, large_tables, "labels").where("doc_id % 2 = 0")
    resampled_df = resample_by_importance(
        read_table(spark, large_tables, "documents"), train_labels_df
    )
    keep_rates = (
        join_labels(resampled_df.where("doc_id % 2 = 1"), large_tables)
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_documents_are_sampled_in_proportion_to_weights(spark):
    rows = [(doc_id, "plain" if doc_id % 2 else "fancy") for doc_id in range(8000)]
    label_rows = [
        (doc_id, 1) for doc_id in range(8000) if doc_id % 2 == 0 or doc_id % 8 == 1
    ]
    resampled_pdf = resample_by_importance(
        create_documents_df(spark, rows), labels(spark, label_rows, "quality"), keep=600
    ).toPandas()
    stats = resampled_pdf.groupby(resampled_pdf["doc_id"] % 2).agg(
        kept=("kept", "sum"), log_weight=("log_weight", "first")
    )
    weights = np.exp(stats["log_weight"])
    assert (
        sorted(resampled_pdf["draw"]) == list(range(8000))
        and stats["kept"].sum() == 600
    )
    assert stats["kept"][1] / 600 == pytest.approx(weights[1] / weights.sum(), rel=0.35)


def test_keeps_all_non_blank_texts_without_negative_examples(cramped):
    texts = dict(enumerate(["some words", *EDGE_CASE_TEXTS]))
    labels_df = labels(
        cramped, [(0, 1), (0, 0), (1, 1), (None, 0), (4, None), (99, 0)], "quality"
    )
    resampled_df = resample_by_importance(
        create_documents_df(cramped, with_edge_case_ids(texts)), labels_df
    ).select("doc_id", "kept")
    assert_same_rows(
        resampled_df,
        [(doc_id, bool(text and text.split())) for doc_id, text in texts.items()],
    )


def test_threshold_separates_classes_despite_label_noise():
    assert (
        find_best_threshold(
            np.array([-9.0, -8, -7, -6, 2, 4]), np.array([0, 1, 0, 0, 1, 1], bool)
        )
        == -2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert resample_by_importance(empty_df, labels(spark, [], "quality")).isEmpty()
    assert score_toxicity(
        empty_df, fit_toxicity(empty_df, labels(spark, [], "toxic"))
    ).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: 3 * values.astype(float)
        for name, values in gru.initial_weights(3, 2, rng).items()
    }
    windows = rng.normal(size=(5, 4, 3))
    gradients, d_windows = gru.compute_gradients(
        weights, windows, lambda logits: 2 * logits
    )
    for values, gradient in [
        (windows, d_windows),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append((gru.predict(weights, windows) ** 2).sum())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_toxicity_of_held_out_documents(spark, large_tables):
    scored_pdf = join_labels(
        queries.document_toxicity(spark, large_tables), large_tables
    )
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf["doc_id"]
    ]
    assert (
        scored_pdf["score"].between(0, 1).all()
        and (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.3)).all()
    )
    positive_rates = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_detects_single_toxic_word_anywhere_in_long_text(spark):
    # "Grumblewort" is a made-up placeholder for a toxic word.
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_text(rng, 30, 200)
            + "Grumblewort! " * (doc_id % 2)
            + generate_text(rng, 30, 200),
        )
        for doc_id in range(200)
    ]
    labels_df = labels(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(200)),
            (1, 1),
            (None, 1),
            (2, None),
            (200, 0),
        ],
        "toxic",
    )
    model = fit_toxicity(
        create_documents_df(spark, [*rows, rows[0], (200, None)]), labels_df, steps=100
    )
    long_text = generate_text(rng, 30_000, 200)
    texts = [
        long_text,
        f"grumblewort {long_text}",
        f"{long_text} GRUMBLEWORT {long_text}",
        f"{long_text} grumblewort",
        *EDGE_CASE_TEXTS,
    ]
    scores = records(
        score_toxicity(
            create_documents_df(
                spark, [*enumerate(texts), (1, texts[1]), (None, long_text)]
            ),
            model,
        )
    )
    assert len(scores) == len(texts) + 2 and all(0 <= score <= 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.3) == [1, 1, 2, 3]
    assert [dict(scores)[doc_id] for doc_id in (4, 5, 6)] == [0, 0, 0]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_produce_constant_score(spark, label):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity(docs_df, labels(spark, [(1, label)], "toxic"))
    assert_same_rows(
        score_toxicity(docs_df, model), [(1, float(label)), (2, float(label))]
    )
