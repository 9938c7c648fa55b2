"""Toxicity scoring with a recurrent network over overlapping sliding windows of a text.

A text's score is the maximum over its windows. Labels are per document, so training also scores every
window and backpropagates through the highest-scoring one. Each word's input features are its embedding,
the mean embedding of its character n-grams, its damped log-likelihood ratio, and the maximum such ratio
over its n-grams. The last two make it possible to train on only a few dozen toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.llm import gru
from cohortree.llm.arrays import (
    lengths_to_bounds,
    lengths_to_run_ids,
    chunk_slices,
    concat_ranges,
    mix64,
    chunk_text_batches,
)
from cohortree.llm.frames import select_texts, binary_labels, sample_per_label
from cohortree.llm.words import UNPUNCTUATED, Words, ngram_hashes, read_ranges
from cohortree.scratch import stage

WINDOW, STRIDE = 32, 24

_NGRAM_BYTES = 5
_EMBEDDING_BITS = 15
_EMBEDDING_SIZE = 7
_HIDDEN_SIZE = 8
_COUNT_BITS = 21
_MARKER_PRECISION = 0.98
"""Assumed fraction of documents containing an abusive word that are toxic."""
_BATCH_DOCUMENTS, _BATCH_WINDOWS = 32, 1024
_RATE, _EMBEDDING_RATE = 0.02, 0.02


class _TextFeatures:
    """A tokenised batch of texts, with its vocabulary and each distinct word's character n-grams."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, UNPUNCTUATED)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.words = encoded.dictionary.to_numpy()
        self.tokens = encoded.indices.to_numpy()
        self.bounds = words.bounds
        occurrence = np.empty(len(self.words), np.int64)
        occurrence[self.tokens] = np.arange(len(self.tokens))
        # Include the surrounding spaces so that n-grams capture word boundaries.
        starts = words.starts[occurrence] - 1
        lengths = words.ends[occurrence] - words.starts[occurrence] + 2
        self.gram_counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
        widths = np.repeat(np.minimum(lengths, _NGRAM_BYTES), self.gram_counts)
        self.grams = mix64(
            read_ranges(words.data, concat_ranges(starts, self.gram_counts), widths)
        )
        self.gram_starts = lengths_to_bounds(self.gram_counts)[:-1]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a (position, window) matrix of token ids, padded with -1, and each window's text index."""
        lengths = np.diff(self.bounds)
        last_starts = np.maximum(lengths - WINDOW, 0)
        counts = np.where(lengths > 0, -(-last_starts // STRIDE) + 1, 0)
        text_ids = lengths_to_run_ids(counts)
        positions = (
            self.bounds[text_ids]
            + np.minimum(concat_ranges(0, counts) * STRIDE, last_starts[text_ids])
            + np.arange(WINDOW)[:, None]
        )
        return (
            np.where(
                positions < self.bounds[text_ids + 1],
                self.tokens.take(positions, mode="clip"),
                -1,
            ),
            text_ids,
        )


@dataclass
class ToxicityModel:
    """A trained network and its lookup tables, about 10 MB regardless of training set size."""

    weights: gru.Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        features = _TextFeatures(texts)
        windows, text_ids = features.windows()
        inputs = self.inputs(
            features,
            *(
                self.evidence[_count_table_slots(hashes)]
                for hashes in (features.words, features.grams)
            ),
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, text_ids, self.logits(inputs, windows).astype(np.float64)
        )
        return gru.sigmoid(max_logits)

    def inputs(
        self,
        features: _TextFeatures,
        word_evidence: np.ndarray,
        gram_evidence: np.ndarray,
    ) -> np.ndarray:
        """Build the input matrix: one row per distinct word, plus a final zero row for padding."""
        subword_sums = np.add.reduceat(
            self.embeddings.take(_embedding_slots(features.grams), axis=0),
            features.gram_starts,
        )
        columns = [
            self.embeddings.take(_embedding_slots(features.words), axis=0),
            subword_sums / features.gram_counts[:, None].astype(np.float32),
            word_evidence,
            np.maximum.reduceat(gram_evidence, features.gram_starts),
        ]
        inputs = np.column_stack(columns)
        return np.concatenate([inputs, np.zeros((1, inputs.shape[1]), inputs.dtype)])

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the logit of each window."""
        logits = np.empty(windows.shape[1], np.float32)
        for chunk in chunk_slices(np.ones(len(logits)), _BATCH_WINDOWS):
            logits[chunk] = gru.predict(
                self.weights, inputs.take(windows[:, chunk], axis=0)
            )
        return logits


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_documents: int = 3000,
    sample_bytes: int = 9 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on labelled documents sampled by a hash of `doc_id`.

    For each label, the sample has at most `sample_documents` untruncated texts totalling at most
    `sample_bytes`. Scores are corrected for the true class prior. Null labels, ids and texts are
    ignored, and rows are deduplicated by id, keeping the maximum text and label.
    """
    valid_labels = stage(binary_labels(labels, label))
    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sample_per_label(valid_labels, sample_documents)), "doc_id"
    )
    texts = stage(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    sizes = texts.select(
        "doc_id", "label", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= sample_bytes)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= sample_bytes
    )
    sample = (
        texts.join(F.broadcast(within_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    toxic_fraction = valid_labels.agg(F.avg(F.col("label").cast("double"))).first()[0]
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        toxic_fraction,
        steps,
        seed,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1 for its full `text`.

    Null texts and texts with no words score 0. Rows are scored independently, so duplicates and null ids
    are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, 2 << 20):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def train(
    texts: pa.Array, labels: np.ndarray, toxic_fraction: float, steps: int, seed: int
) -> ToxicityModel:
    """Fit a model with `toxic_fraction` as the class prior. Single-class labels give a constant score."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        gru.initial_weights(2 * _EMBEDDING_SIZE + 2, _HIDDEN_SIZE, rng),
        np.zeros((1 << _EMBEDDING_BITS, _EMBEDDING_SIZE), np.float32),
        np.zeros(1 << _COUNT_BITS, np.float32),
    )
    unique_indices = _deduplicate_examples(texts, labels)
    doc_features, labels = [
        _TextFeatures(texts[i : i + 1]) for i in unique_indices
    ], labels[unique_indices].astype(np.int64)
    if labels.all() or not labels.any():
        model.weights["output"][:] = 0
        model.weights["offset"][:] = np.inf if labels.any() else -np.inf
        return model

    doc_counts = np.zeros((2, 1 << _COUNT_BITS), np.int32)
    for features, label in zip(doc_features, labels):
        doc_counts[
            label, _count_table_slots(np.concatenate([features.words, features.grams]))
        ] += 1
    model.evidence = _damped_likelihood_ratio(*doc_counts, labels.mean())
    # Train on leave-one-out counts to avoid target leakage: an unseen text is not in the counts either.
    loo_evidence = [
        _damped_likelihood_ratio(doc_counts[0] - 1, doc_counts[1], labels.mean()),
        _damped_likelihood_ratio(doc_counts[0], doc_counts[1] - 1, labels.mean()),
    ]

    optimiser = gru.Adam(model.weights)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_DOCUMENTS // 2) for indices in class_indices]
        )
        _learn(
            model,
            optimiser,
            [doc_features[i] for i in batch],
            labels[batch],
            loo_evidence,
            1 - step / steps,
        )
    model.weights["offset"] += np.log(toxic_fraction / (1 - toxic_fraction))
    return model


def _learn(
    model: ToxicityModel,
    optimiser: gru.Adam,
    doc_features: list[_TextFeatures],
    labels: np.ndarray,
    evidence: list[np.ndarray],
    lr_scale: float,
) -> None:
    """Take one gradient step on the logistic loss of each text's highest-scoring window."""
    tables = [
        model.inputs(
            features,
            *(
                evidence[label][_count_table_slots(hashes)]
                for hashes in (features.words, features.grams)
            ),
        )
        for features, label in zip(doc_features, labels)
    ]
    doc_windows = [features.windows()[0] for features in doc_features]
    offsets = lengths_to_bounds([len(table) for table in tables])[:-1]
    # The padding index -1 stays valid after offsetting: it points to the previous table's final zero row.
    inputs = np.concatenate(tables)
    windows = np.hstack(
        [tokens + offset for tokens, offset in zip(doc_windows, offsets)]
    )
    logits = np.split(
        model.logits(inputs, windows),
        lengths_to_bounds([tokens.shape[1] for tokens in doc_windows])[1:-1],
    )
    top_windows = np.stack(
        [tokens[:, scores.argmax()] for tokens, scores in zip(doc_windows, logits)],
        axis=1,
    )

    gradients, d_inputs = gru.compute_gradients(
        model.weights,
        inputs[top_windows + offsets],
        lambda logit: (gru.sigmoid(logit) - labels) / len(labels),
    )
    optimiser.step(gradients, _RATE * lr_scale)
    for features, window, updates in zip(
        doc_features,
        top_windows.T,
        d_inputs.transpose(1, 0, 2) * (_EMBEDDING_RATE * lr_scale),
    ):
        words = window[window >= 0]
        updates = updates[window >= 0]
        counts = features.gram_counts[words]
        grams = features.grams[concat_ranges(features.gram_starts[words], counts)]
        subword_updates = updates[:, _EMBEDDING_SIZE : 2 * _EMBEDDING_SIZE] / counts[
            :, None
        ].astype(np.float32)
        np.subtract.at(
            model.embeddings,
            _embedding_slots(features.words[words]),
            updates[:, :_EMBEDDING_SIZE],
        )
        np.subtract.at(
            model.embeddings,
            _embedding_slots(grams),
            np.repeat(subword_updates, counts, axis=0),
        )


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> list[int]:
    """Return indices of texts with words, dropping same-label near-duplicates, whose benign rare words would look toxic."""
    first_index_by_key = {}
    for i, label in enumerate(labels):
        hashes = Words(texts[i : i + 1], UNPUNCTUATED).hashes()
        if len(hashes):
            first_index_by_key.setdefault(
                (label, ngram_hashes(hashes, min(len(hashes), 5)).min()), i
            )
    return list(first_index_by_key.values())


def _damped_likelihood_ratio(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Return the damped log-likelihood ratio of the document counts for an abusive versus a neutral word."""
    toxic_weight = np.log(1 / toxic_fraction)
    clean_weight = np.log(1 - _MARKER_PRECISION)
    return np.log1p(
        np.maximum(toxic_counts * toxic_weight + clean_counts * clean_weight, 0) / 4
    ).astype(np.float32)


def _count_table_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _COUNT_BITS).view(np.int64)


def _embedding_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _EMBEDDING_BITS).view(np.int64)
