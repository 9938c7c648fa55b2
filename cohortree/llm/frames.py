"""DataFrame transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import run_bounds
from cohortree.operators.joins import LookupTable

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size unless it is already configured, and return `df` unchanged.

    With Spark's default of 64 MB, a task holds several buffers of that size off-heap. Results are unaffected.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, "4m")
    return df


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_col` value for each key.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_counts = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    if not duplicate_counts.count():
        return df
    duplicate_keys = LookupTable(duplicate_counts.select(key))
    keyed_rows = df.select(key, F.struct("*").alias("_row"))
    max_row = F.max_by(
        "_row", F.struct(F.col("_row")[order_col], F.to_json("_row"))
    ).alias("_row")
    deduplicated = (
        duplicate_keys.join(keyed_rows, [key], "left_semi").groupBy(key).agg(max_row)
    )
    return (
        duplicate_keys.join(keyed_rows, [key], "left_anti")
        .union(deduplicated)
        .select("_row.*")
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `extra_cols` and `text`, and limit the size of Arrow batches sent to Python."""
    return limit_arrow_batch_size(
        documents.select(F.col("doc_id").cast("long"), *extra_cols, "text")
    )


def select_deduplicated_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply `select_texts` and deduplicate by `doc_id`."""
    return deduplicate_by_key(select_texts(documents, *extra_cols), "doc_id", "text")


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`. Nulls are dropped, and conflicting labels resolve to true."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_per_label(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows per `label` value, selected by a hash of `doc_id`."""
    hash_ordered = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        hash_ordered.filter("label")
        .limit(limit)
        .union(hash_ordered.filter("NOT label").limit(limit))
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value strictly between 0 and 1 that depends only on the seed and the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Call `func` with batches of complete groups and their boundary offsets, each group sorted by `order`.

    For millions of small groups, this is much cheaper than one call per group. Keys must be non-null
    integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            bounds = run_bounds(*[batch[key].to_numpy() for key in keys])[:-1]
            pending = [batch[bounds[-1] :]]
            if bounds[-1]:
                yield from func(batch[: bounds[-1]], bounds)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
