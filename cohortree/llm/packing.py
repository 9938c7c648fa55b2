"""Bulk-synchronous best-fit bin packing of documents into training sequences.

Each iteration globally sorts the unplaced pieces and the gaps (free space in open sequences) together by
descending size. In that order, each gap is pushed onto a stack and each piece pops the top one, which is
the smallest free gap it fits in. The stack is never materialized: its height is a running sum, and a
piece's gap is the preceding entry at the same height. Pieces competing for the same gap are therefore
assigned in sort order. The gaps are then updated, and unmatched pieces carry over to the next iteration.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.llm.tokens import tokenize_into_pieces
from cohortree.operators.ordering import preceding_sum, with_running
from cohortree.scratch import stage
from cohortree.sources.tables import create_empty_df

_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize `text` and bin-pack it into sequences of at most `capacity` tokens, splitting only longer documents.

    Returns the rows of `tokenize_into_pieces` with their `sequence_id` and `offset` within the sequence.
    Pieces in a sequence are contiguous, but sequence ids are not consecutive. Rows are not deduplicated,
    so every occurrence of a document is packed, and a null `doc_id` is passed through. A null or empty
    text produces only `end_id`. Other columns are ignored. Empty input returns an empty result.
    """
    tokenized = tokenize_into_pieces(documents, tokenizer_file, capacity, end_id)
    pieces = stage(tokenized.withColumn("item", F.monotonically_increasing_id()))
    short_pieces = pieces.filter(F.col("length") < capacity)
    full_pieces = pieces.filter(F.col("length") == capacity)
    placements, num_sequences = pack_best_fit(short_pieces, capacity)
    full_sequences = full_pieces.withColumns(
        {"sequence_id": F.col("item") + num_sequences, "offset": F.lit(0).cast("long")}
    )
    return (
        short_pieces.join(placements, "item").unionByName(full_sequences).drop("item")
    )


def pack_best_fit(items: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return each item's `sequence_id` and `offset`, and the number of sequences.

    Each `item` must be unique and have a `length` between 1 and `capacity`.
    """
    spark = items.sparkSession
    entries = items.selectExpr("true AS is_item", "item AS key", "length AS size")
    placements = [create_empty_df(spark, _PLACEMENT_SCHEMA)]
    num_sequences = 0
    while True:
        item_counts, gap_counts = _size_counts(entries, capacity)
        if not item_counts.any():
            return reduce(DataFrame.union, placements), num_sequences
        min_item_size, max_item_size = np.flatnonzero(item_counts)[[0, -1]].tolist()
        # Open new sequences only for the larger items, so that smaller items try the existing gaps first.
        num_new = _min_extra_sequences(
            item_counts * (2 * np.arange(capacity + 1) > max_item_size), gap_counts
        )
        new_gaps = spark.range(num_sequences, num_sequences + num_new).select(
            F.lit(False), "id", F.lit(capacity)
        )
        num_sequences += num_new
        entries = entries.filter(F.col("size") >= min_item_size).union(new_gaps)
        gap_counts[capacity] += num_new
        slots = _split_gaps_into_slots(
            entries,
            max_item_size,
            _required_slots_per_gap(item_counts.sum(), gap_counts, max_item_size),
        )
        filled = stage(_fill_sequences(_match_items_to_slots(slots), capacity))
        placements.append(
            filled.filter("item IS NOT NULL").select("item", "key", "offset")
        )
        entries = filled.filter("size > 0").select("is_item", "key", "size")


def _size_counts(entries: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of item sizes and gap sizes, collecting at most `2 * capacity` rows to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_item, size, count in entries.groupBy("is_item", "size").count().collect():
        counts[int(is_item), size] = count
    return counts[1], counts[0]


def _min_extra_sequences(item_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of additional sequences needed.

    For each size, the items of at least that size must fit both by total volume and by count.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    excess_volume = np.cumsum(((item_counts - gap_counts) * sizes)[::-1]).max()
    lower_bounds = [0, -(-excess_volume // capacity)]
    for size in np.flatnonzero(item_counts):
        lower_bounds.append(
            -(
                -(item_counts[size:].sum() - gap_counts @ (sizes // size))
                // (capacity // size)
            )
        )
    return int(max(lower_bounds))


def _required_slots_per_gap(
    num_items: int, gap_counts: np.ndarray, max_item_size: int
) -> int:
    """Return the fewest slots per gap that guarantee every item a slot, capped at the number that fit a sequence."""
    slots_by_size = np.arange(len(gap_counts)) // max_item_size
    return next(
        (
            limit
            for limit in range(1, slots_by_size[-1])
            if gap_counts @ np.minimum(slots_by_size, limit) >= num_items
        ),
        slots_by_size[-1],
    )


def _split_gaps_into_slots(
    entries: DataFrame, max_item_size: int, max_slots: int
) -> DataFrame:
    """Split each gap into up to `max_slots` slots that fit the largest item, so small items need few iterations."""
    count_expr = (
        f"if(is_item, 1, least(greatest(size DIV {max_item_size}, 1), {max_slots}))"
    )
    numbered = entries.selectExpr(
        "*", f"{count_expr} AS slots", f"explode(sequence(1, {count_expr})) AS slot"
    )
    width_expr = f"if(slot = 1, size - (slots - 1) * {max_item_size}, {max_item_size})"
    return numbered.selectExpr(
        "is_item", "key", "size", "slot", f"-{width_expr} AS widest_first"
    )


def _match_items_to_slots(slots: DataFrame) -> DataFrame:
    """Return each slot with its matched `item` and `length`, if any, along with the unmatched items."""
    order_by = ["widest_first", "is_item", "key", "slot"]
    with_height = with_running(
        slots, order_by, height=preceding_sum(F.expr("if(is_item, -1, 1)"))
    )
    # The stack crosses each height at most twice per size, which bounds the size of a window partition.
    height_window = Window.partitionBy(F.expr("height + if(is_item, 0, 1)")).orderBy(
        *order_by
    )
    paired = with_height.withColumns(
        {
            "item": F.lead("key").over(height_window),
            "length": F.lead("size").over(height_window),
            "turn": F.row_number().over(height_window),
        }
    )
    return paired.filter("NOT is_item OR turn = 1").selectExpr(
        "is_item",
        "key",
        "size",
        "slot",
        "if(is_item, NULL, item) AS item",
        "if(is_item, 0, nvl(length, 0)) AS length",
    )


def _fill_sequences(matches: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's new items, storing its free space in the first slot's `size`."""
    sequence_window = Window.partitionBy("is_item", "key").orderBy(F.desc("slot"))
    with_free_space = matches.withColumn(
        "left", F.col("size") - F.sum("length").over(sequence_window)
    )
    return with_free_space.selectExpr(
        "is_item",
        "key",
        "if(slot = 1, left, 0) AS size",
        "item",
        f"{capacity} - left - length AS offset",
    )
