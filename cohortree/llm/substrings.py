"""Remove passages that also occur in an earlier document, using relative Lempel-Ziv parsing.

Each window of words has an anchor (minimizer), the minimum hash of its short n-grams, so identical windows
have the same anchor. Consecutive windows with the same anchor form a segment. Segments are grouped by
anchor into reference blocks. A document is parsed segment by segment against the content that earlier
documents added to the corresponding block, and factors at least one window long become its
duplicate spans.

Two measures limit skew when a passage occurs in a million documents. If a segment has many copies, only
the first is added to the block, since each later copy is a single factor. An anchor that still has too
many segments is split across several blocks, and windows left unmatched in them are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortree.llm import parcels
from cohortree.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    to_byte_buffer,
    flatten,
    list_array,
    lengths_to_run_ids,
    chunk_slices,
    concat_ranges,
    run_bounds,
    mix64,
    chunk_text_batches,
)
from cohortree.llm.frames import select_deduplicated_texts, map_groups
from cohortree.llm.lempel_ziv import ReferenceBlock
from cohortree.llm.words import Words, ngram_hashes, sliding_minima
from cohortree.operators.joins import join_lookup
from cohortree.scratch import stage

_RESULT_SCHEMA = "n_words long, n_removed long, text string, spans array<struct<start: int, stop: int>>"
_ANCHORS_PER_WINDOW = 5
"""Ratio of window length to anchor length. Shorter anchors give fewer segments but more spurious matches."""
_COPY_COUNT_THRESHOLD = 16

_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)
_PARSED_SCHEMA = pa.schema([*parcels.FIELDS, *_SPAN_SCHEMA])
_RECORD_WIDTH = 3


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_stretches: int = 512
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed`, remaining `text` and removed `spans`.

    A word is removed if it is part of `window` consecutive words that also occur in an input document with
    a smaller id. Words are split on ASCII whitespace and compared without normalization. Spans are half-open
    word ranges [`start`, `stop`). Remaining words keep their trailing whitespace. `block_stretches` is the
    approximate maximum number of segments per reference block and does not affect the result.

    Texts are not truncated. Repeats within a document are preserved. A null text has no words and stays null.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the maximum text.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = select_deduplicated_texts(documents)
    segments = texts.mapInArrow(
        partial(_split_into_segments, window=window),
        "doc_id long, start int, stop int, anchor long, digest long",
    )
    duplicates, candidates = _split_duplicate_segments(stage(segments), block_stretches)

    # Both joins with the texts are in the same query plan, so they reuse this shuffle.
    texts_by_id = texts.repartition("doc_id")
    to_fetch = candidates.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, stop, anchor, blocks)) AS wanted")
    )
    segment_texts = texts_by_id.join(to_fetch, "doc_id").mapInArrow(
        _fetch_segments,
        "doc_id long, start int, stop int, anchor long, blocks long, text binary",
    )
    route = parcels.plan_route_for_texts(texts)
    parsed = map_groups(
        segment_texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "start"), "blocks")
        ),
        ["anchor", "block"],
        partial(_parse_blocks, window=window, route=route),
        from_arrow_schema(_PARSED_SCHEMA),
        order=["doc_id"],
    )
    by_bucket = parcels.relay(parsed, route, _RECORD_WIDTH).groupBy("bucket")
    matches = by_bucket.applyInArrow(
        lambda bucket: _settle(bucket, window), from_arrow_schema(_SPAN_SCHEMA)
    )
    spans = (
        duplicates.union(matches)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and process every text twice.
    result_col = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()(
        "text", "spans"
    )
    return (
        texts_by_id.join(spans, "doc_id", "left")
        .withColumn("kept", result_col)
        .select("doc_id", "kept.*")
    )


def _split_duplicate_segments(
    segments: DataFrame, block_stretches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the later copies of frequent segments, and the segments to parse with their anchor's `blocks` count."""
    has_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("several")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(has_multiple_docs)
        .where("several")
        .select("anchor")
    )
    shared = stage(join_lookup(segments, shared_anchors, ["anchor"], "left_semi"))
    counts = shared.groupBy("anchor", "digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    flagged = join_lookup(
        shared,
        counts.where(F.col("copies") > _COPY_COUNT_THRESHOLD),
        ["anchor", "digest"],
        "left",
    )
    flagged = stage(
        flagged.selectExpr(
            "doc_id", "start", "stop", "if(doc_id > first, NULL, anchor) AS anchor"
        )
    )
    candidates = flagged.where("anchor IS NOT NULL")
    blocks = candidates.groupBy("anchor").agg(
        has_multiple_docs, F.ceil(F.count("*") / block_stretches).alias("blocks")
    )
    return flagged.where("anchor IS NULL").drop("anchor"), join_lookup(
        candidates, blocks.where("several"), ["anchor"]
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(window // _ANCHORS_PER_WINDOW, 1)
    for batch in chunk_text_batches(batches):
        words = Words(batch["text"])
        hashes, (starts, counts) = words.hashes(), words.gram_starts(window)
        anchors = sliding_minima(
            ngram_hashes(hashes, anchor_words), window - anchor_words + 1
        )[starts]
        rows = lengths_to_run_ids(counts)
        runs = run_bounds(rows, anchors)
        # Only periodic text has the same anchor for longer than one window.
        segments_per_run = -(-np.diff(runs) // window)
        first_windows = (
            np.repeat(runs[:-1], segments_per_run)
            + concat_ranges(0, segments_per_run) * window
        )
        start = starts[first_windows] - words.bounds[rows[first_windows]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first_windows]),
                "start": start.astype(np.int32),
                "stop": (
                    start + np.diff(first_windows, append=len(starts)) + window - 1
                ).astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "digest": np.add.reduceat(
                    ngram_hashes(hashes, window)[starts], first_windows
                ).view(np.int64),
            }
        )


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        words, (segments, counts) = Words(batch["text"]), flatten(batch["wanted"])
        rows = lengths_to_run_ids(counts)
        columns = dict(zip(segments.type.names, segments.flatten()))
        starts = words.starts[words.bounds[rows] + columns["start"].to_numpy()]
        lengths = (
            words.ends[words.bounds[rows] + columns["stop"].to_numpy() - 1] - starts
        )
        passages = binary_array(
            words.data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), **columns, "text": passages}
        )


def _parse_blocks(
    batch: pa.RecordBatch, bounds: np.ndarray, window: int, route: parcels.Route
) -> Iterator[pa.RecordBatch]:
    """Yield spans for factors of at least `window` words, then the packed unmatched windows of multi-block anchors."""
    ids = batch["doc_id"].to_numpy()
    offsets = batch["start"].to_numpy()
    passages = batch["text"].to_pylist()
    matches = []
    for block_start, block_stop in pairwise(bounds):
        reference = ReferenceBlock()
        for doc_id, rows in groupby(range(block_start, block_stop), ids.item):
            new_segments = []
            for row in rows:
                words = passages[row].split()
                factors = list(reference.factors(words))
                matches += [
                    (row, start, stop)
                    for start, stop in factors
                    if stop - start >= window
                ]
                if factors != [(0, len(words))] and doc_id < ids[block_stop - 1]:
                    new_segments.append(words)
            # Add segments only after parsing the document, so that repeats within it are preserved.
            for words in new_segments:
                reference.add(words)
    row, start, stop = np.array(matches, np.int64).reshape(-1, 3).T
    spans = {
        "doc_id": ids[row],
        "start": offsets[row] + start,
        "stop": offsets[row] + stop,
    }
    yield parcels.pad_to_schema(
        {"bucket": mix64(ids[row]) % route[-1], **spans}, _PARSED_SCHEMA
    )

    words = Words(batch["text"])
    unmatched = np.repeat(batch["blocks"].to_numpy() > 1, words.counts)
    unmatched[concat_ranges(words.bounds[row] + start, stop - start - window + 1)] = (
        False
    )
    starts, counts = words.gram_starts(window)
    row, starts = (
        lengths_to_run_ids(counts)[unmatched[starts]],
        starts[unmatched[starts]],
    )
    hashes = ngram_hashes(words.hashes(), window)[starts]
    yield parcels.pad_to_schema(
        parcels.pack(
            route[0], hashes, ids[row], offsets[row] + starts - words.bounds[row]
        ),
        _PARSED_SCHEMA,
    )


def _settle(bucket: pa.Table, window: int) -> pa.Table:
    """Combine the factor spans with windows that match an earlier document in another block of the same anchor."""
    hashes, ids, starts = parcels.unpack(bucket["parcel"], _RECORD_WIDTH)
    order = np.lexsort((ids, hashes))
    runs = run_bounds(hashes[order])
    dup_idx = order[ids[order] > np.repeat(ids[order[runs[:-1]]], np.diff(runs))]
    windows = pa.table(
        [ids[dup_idx], starts[dup_idx], starts[dup_idx] + window], _SPAN_SCHEMA.names
    ).cast(_SPAN_SCHEMA)
    return pa.concat_tables([bucket.select(_SPAN_SCHEMA.names).drop_null(), windows])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = chunk_slices(np.diff(to_byte_buffer(texts)[1]), 1 << 20)
    return pa.concat_arrays(
        [_remove_spans_from_chunk(texts[chunk], spans[chunk]) for chunk in chunks]
    )


def _remove_spans_from_chunk(texts: pa.Array, span_lists: pa.Array) -> pa.StructArray:
    words, (spans, counts), (data, byte_bounds) = (
        Words(texts),
        flatten(span_lists),
        to_byte_buffer(texts),
    )
    first_word = words.bounds[lengths_to_run_ids(counts)]
    rows = lengths_to_run_ids(words.counts)
    n_starts, n_stops = (
        np.bincount(first_word + pos.to_numpy(), minlength=len(rows) + 1)
        for pos in spans.flatten()
    )
    is_removed = np.cumsum(n_starts - n_stops)[:-1] > 0
    runs = run_bounds(rows, is_removed)
    start = runs[:-1][is_removed[runs[:-1]]]
    stop = runs[1:][is_removed[runs[:-1]]]
    span_rows = rows[start]

    shift = (byte_bounds[:-1] - words.origins)[span_rows]
    byte_start = words.starts[start] + shift
    next_word = words.starts.take(stop, mode="clip") + shift
    byte_stop = np.where(
        stop < words.bounds[span_rows + 1], next_word, byte_bounds[span_rows + 1]
    )
    remaining = np.delete(data, concat_ranges(byte_start, byte_stop - byte_start))
    span_bounds = lengths_to_bounds(np.bincount(span_rows, minlength=len(texts)))
    merged_spans = [
        pa.array(pos - words.bounds[span_rows], pa.int32()) for pos in (start, stop)
    ]
    cleaned = binary_array(
        remaining, byte_bounds - lengths_to_bounds(byte_stop - byte_start)[span_bounds]
    ).view(pa.string())
    columns = {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(np.diff(lengths_to_bounds(stop - start)[span_bounds])),
        "text": cleaned.take(
            pa.array(
                np.arange(len(texts)),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )
        ),
        "spans": list_array(
            pa.StructArray.from_arrays(merged_spans, ["start", "stop"]), span_bounds
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
