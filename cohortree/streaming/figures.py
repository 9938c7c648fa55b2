"""Streaming jobs over the feed of new, revised and withdrawn figures. Each job maintains `<root>/table`.

Arbitrarily late revisions must be applied, so there is no watermark and state is never evicted. State holds
each figure's latest update, including withdrawals as tombstones, so that an older update cannot restore it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.dates import utc_day
from cohortree.functions.numbers import nan_to_null
from cohortree.operators.revisions import (
    FIGURE_KEY,
    pivot_latest_updates,
    get_latest_updates,
    effective_amount,
)
from cohortree.panel import KEY
from cohortree.sources.revised import MergeOnReadTable
from cohortree.streaming.job import StreamJob, build_upsert_writer

_FIGURE_SCHEMA = "country string, indicator_name string, year int, amount double"
_LATE_MICROSECONDS = 24 * 3600 * 10**6


def latest_figures(feed: DataFrame, root: str) -> StreamJob:
    """Maintain each figure's current amount and update metadata. Figures with no current amount are deleted."""
    schema = (
        f"{_FIGURE_SCHEMA}, update_id bigint, published_at timestamp, footnote string"
    )
    table = MergeOnReadTable(
        feed.sparkSession, f"{root}/table", schema, "year", FIGURE_KEY
    )
    latest_df = get_latest_updates(feed, effective_amount().alias("amount"), "footnote")
    changes_df = latest_df.withColumn("removed", F.col("amount").isNull())
    return StreamJob(
        [build_upsert_writer(changes_df, table, f"{root}/checkpoint")], table.read
    )


def live_panel(feed: DataFrame, root: str) -> StreamJob:
    """Maintain one panel row for each country and year that currently has both CO2 and GDP values.

    Both indicators share one state row, because a stream-stream join cannot retract a row it has emitted.
    """
    schema = "country string, year int, co2 double, gdp double, as_of timestamp"
    table = MergeOnReadTable(feed.sparkSession, f"{root}/table", schema, "year", KEY)
    derived_columns = {
        "as_of": F.greatest("co2_at", "gdp_at"),
        "removed": F.expr("co2 IS NULL OR gdp IS NULL"),
    }
    changes_df = pivot_latest_updates(feed).withColumns(derived_columns)
    return StreamJob(
        [build_upsert_writer(changes_df, table, f"{root}/checkpoint")], table.read
    )


def filled_series(feed: DataFrame, root: str, buckets: int = 16) -> StreamJob:
    """Maintain each country's series, forward-filling gaps from donor_year. Withdrawn and zero values are excluded.

    A change can affect all later years of its series, so the table is hash-partitioned by country
    rather than by year. `buckets` must not change for the lifetime of the table.
    """
    schema = f"{_FIGURE_SCHEMA}, donor_year int, bucket int"
    series_key = ["country", "indicator_name"]
    table = MergeOnReadTable(
        feed.sparkSession, f"{root}/table", schema, "bucket", FIGURE_KEY
    )
    is_removed = F.col("withdrawn") | F.col("amount").eqNullSafe(0)
    changes_df = get_latest_updates(
        feed, nan_to_null("amount").alias("amount"), is_removed.alias("removed")
    )
    changes_df = changes_df.withColumn(
        "bucket", F.pmod(F.hash("country"), F.lit(buckets))
    )

    def forward_fill(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        pruned_df = stored_df.filter(
            F.col("bucket").isin(table.settled.partitions_of(batch_df))
        )
        retained_df = pruned_df.join(batch_df, series_key, "left_semi").join(
            batch_df, list(FIGURE_KEY), "left_anti"
        )
        unfilled_columns = {
            "amount": F.expr("if(donor_year = year, amount, NULL)"),
            "removed": F.lit(False),
        }
        affected_df = retained_df.withColumns(unfilled_columns).unionByName(
            batch_df, allowMissingColumns=True
        )
        # A series has one row per year.
        window = Window.partitionBy(*series_key).orderBy("year")
        fill_value = F.expr("if(removed, NULL, amount)")
        donor_year = F.max(F.when(fill_value.isNotNull(), F.col("year"))).over(window)
        return affected_df.withColumns(
            {"amount": F.last(fill_value, True).over(window), "donor_year": donor_year}
        )

    return StreamJob(
        [build_upsert_writer(changes_df, table, f"{root}/checkpoint", forward_fill)],
        lambda: table.read().drop("bucket"),
    )


def feed_quality(feed: DataFrame, root: str) -> StreamJob:
    """Count total, withdrawn, missing, zero and late updates per UTC publication date and indicator."""
    key = ["published_day", "indicator_name"]
    flags = {
        "n_withdrawn": F.col("withdrawn"),
        "n_missing": ~F.col("withdrawn") & nan_to_null("amount").isNull(),
        "n_zero": ~F.col("withdrawn") & F.col("amount").eqNullSafe(0),
        "n_late": F.unix_micros("received_at") - F.unix_micros("published_at")
        > _LATE_MICROSECONDS,
    }
    updates_df = feed.select(
        "update_id",
        utc_day("published_at").alias("published_day"),
        F.coalesce("indicator_name", F.lit("unknown")).alias("indicator_name"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    deduped_df = updates_df.mapInArrow(
        _deduplicate_batches, updates_df.schema
    ).dropDuplicates(["update_id"])
    daily_df = deduped_df.groupBy(*key).agg(
        F.count("*").alias("n_updates"), *[F.count_if(n).alias(n) for n in flags]
    )
    daily_df = daily_df.withColumn("month", F.trunc("published_day", "month"))
    table = MergeOnReadTable(
        feed.sparkSession,
        f"{root}/table",
        daily_df.schema.toNullable().toDDL(),
        "month",
        key,
    )
    writer = build_upsert_writer(
        daily_df.withColumn("removed", F.lit(False)), table, f"{root}/checkpoint"
    )
    return StreamJob([writer], lambda: table.read().drop("month"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop replayed rows in each Arrow batch before the shuffle, as streaming deduplication has no map-side combine."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
