"""Select documents that resemble a target distribution using importance resampling.

Two generative models are fitted on hashed n-gram counts, one for the target and one for the raw corpus.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to weight.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_run_ids,
    mix64,
    chunk_text_batches,
)
from cohortree.llm.frames import (
    binary_labels,
    sample_per_label,
    select_deduplicated_texts,
    uniform,
)
from cohortree.llm.words import Words
from cohortree.operators.ordering import number_rows
from cohortree.scratch import stage

_HASH_BUCKET_BITS = 14
_PRIOR_COUNT = 5
"""Pseudocount that smooths the target model towards the raw model in low-count buckets."""
_PASSAGE_WORDS = 128
"""Log weights of longer documents are normalized to this many words to avoid length bias."""

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_TABLE = bytes.maketrans(
    _LETTERS + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)


def resample_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    keep: int | None = None,
    max_per_label: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `log_weight`, `draw` (zero-based sampling rank) and `kept` flag.

    The target model is fitted on documents whose `label_col` is 1, and the raw model on all documents. At most
    `max_per_label` labelled documents are used per class. `keep` is the sample size. It defaults to the number
    of documents above the threshold that best separates the labels, or all of them if there is only one class.

    Texts are not truncated. Texts that are null or have no words get a null weight and are never kept. Ties are
    broken by the noise, which depends only on `doc_id` and `seed`. Rows with a null `doc_id` are dropped, and
    the rest are deduplicated by `doc_id`, keeping the maximum text. Null labels and other columns are ignored.
    Empty input produces empty output.
    """
    texts = select_deduplicated_texts(documents)
    sampled_labels = F.broadcast(
        stage(sample_per_label(binary_labels(labels, label_col), max_per_label))
    )
    log_ratios = _fit_log_ratios(texts.join(sampled_labels, "doc_id", "left"))

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = Words(batch["text"])
            word_log_ratios = sum(
                log_ratios[buckets] for buckets in _ngram_buckets(words)
            )
            sums = np.bincount(
                lengths_to_run_ids(words.counts), word_log_ratios, len(batch)
            )
            weights = sums * _PASSAGE_WORDS / np.maximum(words.counts, _PASSAGE_WORDS)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "log_weight": pa.array(weights, mask=words.counts == 0),
                }
            )

    weighted = stage(
        texts.mapInArrow(compute_log_weights, "doc_id long, log_weight double")
    )
    if keep is None:
        labelled = weighted.dropna().join(sampled_labels, "doc_id").toArrow()
        threshold = find_best_threshold(
            labelled["log_weight"].to_numpy(), labelled["label"].to_numpy()
        )
        keep = weighted.filter(F.col("log_weight") > threshold).count()
    # Sorting ascending by this key is equivalent to sorting descending by log weight plus Gumbel noise.
    sort_key = F.coalesce(
        F.log(-F.log(uniform(seed, "doc_id"))) - F.col("log_weight"), F.lit(np.inf)
    )
    ranked = number_rows(
        weighted.withColumn("key", sort_key), "draw", ["key", "doc_id"]
    )
    return ranked.selectExpr(
        "doc_id",
        "log_weight",
        "draw",
        f"draw < {keep} AND log_weight IS NOT NULL AS kept",
    )


def find_best_threshold(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the lowest threshold that minimizes misclassifications, as the midpoint of two adjacent scores."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    errors = np.cumsum([0, *np.bincount(inverse, np.where(is_positive, 1, -1))[:-1]])
    best_idx = errors.argmin()
    return (
        float(unique_scores[best_idx - 1 : best_idx + 1].mean())
        if best_idx and is_positive.any()
        else -np.inf
    )


def _fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio of target texts (`label` is true) to all texts."""
    counts = texts.select("text", "label").mapInArrow(
        _count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts = totals["raw"].to_numpy()
    target_counts = totals["target"].to_numpy()
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(1 << _HASH_BUCKET_BITS)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    )
    return log_ratios


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, 1 << _HASH_BUCKET_BITS), np.int64)
    for batch in chunk_text_batches(batches):
        words = Words(batch["text"])
        in_target = np.repeat(
            batch["label"].fill_null(False).to_numpy(zero_copy_only=False), words.counts
        )
        for buckets in _ngram_buckets(words):
            raw_counts += np.bincount(buckets, minlength=len(raw_counts))
            target_counts += np.bincount(buckets[in_target], minlength=len(raw_counts))
    nonempty = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "raw": raw_counts[nonempty],
            "target": target_counts[nonempty],
        }
    )


def _ngram_buckets(words: Words) -> list[np.ndarray]:
    """Return the hash buckets of the unigram, bigram and word-shape trigram ending at each word.

    A word shape encodes the classes of the first and last characters and whether the word repeats the previous one.
    Shape features detect low-quality text made of words too rare to have been counted.
    """
    doc_starts = words.bounds[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    hashes = words.hashes()
    classes = np.frombuffer(_SHAPE_TABLE, np.uint8).astype(np.int64)
    prev_hashes = lag(hashes)
    shapes = (
        classes[words.data[words.starts]] << 9
        | classes[words.data[words.ends - 1]] << 1
        | (hashes == prev_hashes)
    )
    ngrams = (
        hashes,
        mix64(prev_hashes * GOLDEN_GAMMA + hashes),
        mix64(lag(lag(shapes) << 17 | shapes) << 17 | shapes),
    )
    return [(ngram >> 64 - _HASH_BUCKET_BITS).view(np.int64) for ngram in ngrams]
