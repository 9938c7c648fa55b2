"""Build compressed sets of word shingles for a document similarity join.

A shingle unique to one document contributes to no intersection, so it is only counted. Shingles that occur
in exactly the same documents are interchangeable, so they are merged into one token weighted by their
count. This reduces two near duplicates to one token each while preserving all intersection sizes. Shingles
and document sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortree.llm import parcels
from cohortree.llm.arrays import (
    lengths_to_bounds,
    list_array,
    lengths_to_run_ids,
    run_bounds,
    mix64,
    chunk_text_batches,
)
from cohortree.llm.words import LOWER_CASE, Words, ngram_hashes
from cohortree.scratch import stage
from cohortree.session import get_max_tasks

_CHUNK_BYTES = 4 << 20
_RECORD_WIDTH = 4

# A `holder` identifies a chunk-local posting list: the documents in one chunk that contain a given shingle.
# Document metadata rows are shuffled along with the packed records, so the texts are scanned only once.
_DOCUMENT_FIELDS = [
    ("doc_id", pa.int64()),
    ("size", pa.int64()),
    ("holders", pa.list_(pa.int64())),
]
_POSTING_SCHEMA = pa.schema([*parcels.FIELDS, *_DOCUMENT_FIELDS])
_COUNT_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("holder", "frequency", "token", "owner")],
        *_DOCUMENT_FIELDS,
    ]
)


def build_weighted_sets(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set `size` of every document, and the `tokens` of documents that share a shingle.

    Each token has a document `frequency`, an id (`token`), a `weight` and an `owner` (the smallest
    `doc_id` containing it). Tokens follow a single global order, by ascending frequency.
    """
    route = parcels.plan_route_for_texts(texts)
    emit_postings = partial(_emit_shingles, shingle_words=shingle_words, route=route)
    # Sort so that a retried task produces the same posting lists.
    postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_postings, from_arrow_schema(_POSTING_SCHEMA)
    )
    shuffled = parcels.relay(postings, route, _RECORD_WIDTH)
    by_bucket = shuffled.repartition(
        get_max_tasks(texts.sparkSession), "bucket"
    ).groupBy("bucket")
    shingle_counts = by_bucket.applyInArrow(
        _count_shingles, from_arrow_schema(_COUNT_SCHEMA)
    )
    aggregated = stage(
        shingle_counts.groupBy(*_COUNT_SCHEMA.names).agg(F.count("*").alias("weight"))
    )

    documents = aggregated.where("doc_id IS NOT NULL")
    tokens = aggregated.select(
        "holder", F.struct("frequency", "token", "weight", "owner").alias("token")
    )
    doc_tokens = documents.select(
        "doc_id", "size", F.explode("holders").alias("holder")
    ).join(tokens, "holder")
    token_sets = doc_tokens.groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return documents.select("doc_id", "size"), token_sets


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the row index of each.

    A text with at least one word but fewer than `shingle_words` forms a single shingle.
    """
    words = Words(texts, LOWER_CASE)
    hashes, (starts, counts) = words.hashes(), words.gram_starts(shingle_words)
    shingles = [ngram_hashes(hashes, shingle_words)[starts]]
    rows = [lengths_to_run_ids(counts)]
    for length in np.unique(words.counts[(counts == 0) & (words.counts > 0)]):
        short_rows = np.flatnonzero(words.counts == length)
        shingles.append(
            ngram_hashes(
                hashes[words.bounds[short_rows] + np.arange(length)[:, None]], length
            )[0]
        )
        rows.append(short_rows)
    return np.concatenate(shingles), np.concatenate(rows)


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, route: parcels.Route
) -> Iterator[pa.RecordBatch]:
    """Emit one packed record per distinct shingle in each chunk, plus one metadata row per document."""
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        hashes, rows = shingle_hashes(batch["text"], shingle_words)
        shingles, shingle_idx = np.unique(hashes, return_inverse=True)
        postings = np.sort(shingle_idx << 32 | rows)
        postings = postings[run_bounds(postings)[:-1]]
        rows = postings & 0xFFFFFFFF
        bounds = run_bounds(postings >> 32)
        doc_counts, first_rows = np.diff(bounds), rows[bounds[:-1]]
        # A document set's id is the sum of its members' hashes, so the ids of disjoint sets sum to their union's id.
        doc_hashes = mix64(doc_ids).view(np.int64)
        set_ids = np.add.reduceat(doc_hashes[rows], bounds[:-1])

        order = np.argsort(
            first_rows.astype(np.min_scalar_type(len(doc_ids))), kind="stable"
        )
        records = [
            col[order]
            for col in (
                shingles,
                doc_ids[first_rows],
                doc_counts,
                set_ids - doc_hashes[first_rows],
            )
        ]
        yield parcels.pad_to_schema(parcels.pack(route[0], *records), _POSTING_SCHEMA)

        is_shared = np.repeat(doc_counts > 1, doc_counts)
        member_rows = np.concatenate([np.arange(len(doc_ids)), rows[is_shared]])
        member_set_ids = np.concatenate(
            [doc_hashes, np.repeat(set_ids, doc_counts)[is_shared]]
        )
        order = np.lexsort((member_set_ids, member_rows))
        distinct_idx = order[run_bounds(member_rows[order], member_set_ids[order])[:-1]]
        doc_metadata = {
            "bucket": (doc_hashes % route[-1]).astype(np.int32),
            "doc_id": doc_ids,
            "size": np.bincount(rows, minlength=len(doc_ids)),
            "holders": list_array(
                member_set_ids[distinct_idx], run_bounds(member_rows[distinct_idx])
            ),
        }
        yield parcels.pad_to_schema(doc_metadata, _POSTING_SCHEMA)


def _count_shingles(bucket: pa.Table) -> pa.Table:
    """Map each posting list of a shared shingle to the shingle's token, passing document metadata rows through."""
    shingles, first_ids, doc_counts, other_hash_sums = parcels.unpack(
        bucket["parcel"], _RECORD_WIDTH
    )
    order = np.argsort(shingles)
    bounds = run_bounds(shingles[order])
    frequency = np.add.reduceat(doc_counts[order], bounds[:-1])
    order = order[np.repeat(frequency > 1, np.diff(bounds))]
    lengths = np.diff(bounds)[frequency > 1]
    set_ids = other_hash_sums[order] + mix64(first_ids[order]).view(np.int64)
    starts = lengths_to_bounds(lengths)[:-1]
    tokens = {
        "holder": set_ids,
        "frequency": np.repeat(frequency[frequency > 1], lengths),
        "token": np.repeat(np.add.reduceat(set_ids, starts), lengths),
        "owner": np.repeat(np.minimum.reduceat(first_ids[order], starts), lengths),
    }
    doc_batches = (
        bucket.select([name for name, _ in _DOCUMENT_FIELDS])
        .drop_null()
        .combine_chunks()
        .to_batches()
    )
    doc_metadata = [
        dict(zip(batch.schema.names, batch.columns)) for batch in doc_batches
    ]
    return pa.Table.from_batches(
        [
            parcels.pad_to_schema(columns, _COUNT_SCHEMA)
            for columns in (tokens, *doc_metadata)
        ]
    )
