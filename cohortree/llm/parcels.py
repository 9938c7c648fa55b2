"""Shuffle billions of tiny records as compressed blocks (parcels), since a row is several times a record's size.

A record consists of a hash and additional 64-bit integers, and is range-partitioned into a bucket by its
hash. The bucket count grows with the corpus while the input per task does not, so partitioning directly
into all buckets would degrade to one parcel per record. Instead, each task partitions into a bounded
number of coarse ranges, and intermediate shuffles (relays) split those into finer ones, as in a radix sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import chunk_slices, run_bounds
from cohortree.session import get_max_tasks

FIELDS = [("bucket", pa.int32()), ("parcel", pa.binary())]

Route = Sequence[int]
"""The number of buckets at each shuffle stage."""

_TEXT_BYTES_PER_BUCKET = 4 << 20
_RELAY_CHUNK_BYTES = 4 << 20
_FAN_OUT = 8192
"""Keeps dozens of records per parcel. Up to 32 GB of text needs no intermediate shuffle; up to 256 TB needs one."""


def plan_route_for_texts(texts: DataFrame) -> Route:
    """Plan a route with enough buckets for each to fit in memory, even if every word of `text` yields a record."""
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    return plan_route(
        max(get_max_tasks(texts.sparkSession), total_bytes // _TEXT_BYTES_PER_BUCKET)
    )


def plan_route(buckets: int) -> Route:
    """Plan the fewest shuffle stages that reach the given bucket count, with the same fan-out at each stage."""
    num_stages = next(n for n in count(1) if _FAN_OUT**n >= buckets)
    return [
        *(round(buckets ** (stage / num_stages)) for stage in range(1, num_stages)),
        buckets,
    ]


def pack(buckets: int, hashes: np.ndarray, *columns: np.ndarray) -> dict[str, pa.Array]:
    """Partition records by hash range and compress each non-empty bucket into one parcel."""
    bucket_ids = ((hashes.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    parcels = []
    for start, stop in pairwise(bounds):
        records = np.stack(
            [
                column[order[start:stop]].astype(np.int64)
                for column in (hashes, *columns)
            ]
        )
        # Delta-encoding increasing or constant columns yields mostly zero bytes, which byte shuffling groups together.
        deltas = np.diff(records, prepend=0).view(np.uint8).reshape(len(records), -1, 8)
        parcels.append(
            compressor.compress(np.ascontiguousarray(deltas.transpose(0, 2, 1)))
        )
    return {
        "bucket": pa.array(bucket_ids[order[bounds[:-1]]], pa.int32()),
        "parcel": pa.array(parcels, pa.binary()),
    }


def unpack(parcels: pa.Array, width: int) -> np.ndarray:
    """Decode parcels into an array of shape (`width`, number of records), with the hashes in the first row."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((width, 0), np.int64)]
    for parcel in parcels.drop_null():
        byte_planes = np.frombuffer(
            decompressor.decompress(parcel.as_buffer()), np.uint8
        ).reshape(width, 8, -1)
        deltas = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=-1).view(np.int64)
        chunks.append(deltas.reshape(width, -1).cumsum(axis=1))
    return np.concatenate(chunks, axis=1)


def relay(packed: DataFrame, route: Route, width: int) -> DataFrame:
    """Repartition parcels from the route's first bucket count to its last. Rows with a null parcel pass through."""
    num_tasks = get_max_tasks(packed.sparkSession)
    for input_buckets, output_buckets in pairwise(route):
        # A coarse bucket need not be in a single partition, so salt the key to spread the work across all tasks.
        salt = F.spark_partition_id() % -(-num_tasks // input_buckets)
        shuffled = packed.repartition(num_tasks, "bucket", salt).sortWithinPartitions(
            "bucket"
        )
        packed = shuffled.mapInArrow(
            partial(_repack, buckets=output_buckets, width=width), packed.schema
        )
    return packed


def pad_to_schema(
    columns: Mapping[str, np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from `columns`, filling missing fields with nulls so plain rows and parcels can share a schema."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def _repack(
    batches: Iterator[pa.RecordBatch], buckets: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["parcel"].is_null())
        parcels = batch["parcel"].drop_null()
        for chunk in chunk_slices(
            pc.binary_length(parcels).to_numpy(), _RELAY_CHUNK_BYTES
        ):
            yield pad_to_schema(
                pack(buckets, *unpack(parcels[chunk], width)), batch.schema
            )
