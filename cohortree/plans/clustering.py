"""Clustering jobs: cluster a panel and write the labelled rows to one folder per year."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.clustering.labels import cluster
from cohortree.clustering.linkage import Linkage
from cohortree.files import Location
from cohortree.functions.numbers import all_finite
from cohortree.operators.cleaning import filter_periods
from cohortree.panel import CLUSTERED_YEARS, FEATURES, points
from cohortree.scratch import stage, staging_scope
from cohortree.session import get_max_tasks, task_rows
from cohortree.sources.panel_csv import HEADINGS, parse_panel_lines
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.tables import RESULTS_SCHEMA, create_empty_df
from cohortree.sources.text_files import read_lines, write_report

_log = logging.getLogger(__name__)

_TASK_WAVES_PER_STEP = 8


def cluster_by_period(
    panel_df: DataFrame,
    order_by: str | Sequence[str] = "row_id",
    years: range = CLUSTERED_YEARS,
    linkage: Linkage = Linkage.UNION,
    truncate: bool = False,
) -> DataFrame:
    """Cluster the panel's points separately for each of `years`, adding a cluster `label` column."""
    return cluster(
        points(panel_df, years), ["year"], FEATURES, order_by, linkage, truncate
    )


def run_clustering(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    years: range = CLUSTERED_YEARS,
    linkage: Linkage = Linkage.UNION,
    resume: bool = False,
    pause_after: int | None = None,
) -> DataFrame:
    """Cluster the panel files at `input_path`, overwrite the results at `output_path`, and read them back.

    Existing results are cleared once the input has been read. Years are then written in batches, up to and
    including the year `pause_after` if set. With `resume`, completed years are kept instead, provided they were
    computed from the same points, years and linkage. A report in `<output_path>/_lines` counts the headers,
    invalid lines, lines outside `years` and valid points.
    """
    result_folders = ResultFolders(spark, output_path)
    lines_df = parse_panel_lines(read_lines(spark, input_path))
    line_type = (
        F.when(F.col("line_text") == ",".join(HEADINGS), "header")
        .when(F.col("year").isNull() | ~all_finite(FEATURES), "unusable")
        .when(F.col("year").between(years.start, years.stop - 1), "point")
        .otherwise("other_year")
    )
    with staging_scope():
        # Duplicate lines are interchangeable. A unique tiebreaker lets a sort distribute them across partitions.
        tiebreaker = F.monotonically_increasing_id().alias("copy")
        typed_df = stage(
            lines_df.select(
                "country", "year", *FEATURES, tiebreaker, line_type.alias("kind")
            )
        )
        checksum = F.sum(F.xxhash64("country", *FEATURES).cast("decimal(20)"))
        year_stats = sorted(
            map(
                tuple,
                points(typed_df, years)
                .groupBy("year")
                .agg(F.count("*"), checksum)
                .collect(),
            )
        )
        run_marker = (
            Location(spark, output_path)
            / f"_run_{hashlib.sha256(repr((year_stats, str(linkage))).encode()).hexdigest()}"
        )
        if not (resume and run_marker.exists()):
            result_folders.overwrite(
                create_empty_df(spark, RESULTS_SCHEMA), gathered=True
            )
            write_report(typed_df.groupBy("kind").count(), f"{output_path}/_lines")
            run_marker.touch()
        pending_years = {
            year for year in years if pause_after is None or year <= pause_after
        } - {*result_folders.finished_years()}
        for batch_years in _steps(
            spark,
            {year: count for year, count, _ in year_stats if year in pending_years},
        ):
            _log.info("clustering %s", batch_years)
            with staging_scope():
                batch_df = filter_periods(typed_df.drop("kind"), batch_years)
                labelled_df = cluster_by_period(
                    batch_df, ["country", *FEATURES, "copy"], years, linkage
                )
                result_folders.replace_years(labelled_df.drop("copy"), gathered=True)
    return result_folders.read().select("country", "year", *FEATURES, "label")


def _steps(spark: SparkSession, row_counts: Mapping[int, int]) -> list[list[int]]:
    """Group years into batches by row count, each sized to fill several waves of tasks."""
    rows_per_batch = _TASK_WAVES_PER_STEP * get_max_tasks(spark) * task_rows(spark)
    batches, row_offset = defaultdict(list), 0
    for year, row_count in row_counts.items():
        batches[row_offset // rows_per_batch].append(year)
        row_offset += row_count
    return list(batches.values())


def resume_clustering(
    panel_df: DataFrame,
    output_path: str,
    years: range = CLUSTERED_YEARS,
    years_per_step: int = 10,
    linkage: Linkage = Linkage.UNION,
) -> list[int]:
    """Cluster the years not yet completed at `output_path`, and return those years.

    Completed years are neither read nor written; partially written years are overwritten. Results are
    written in batches of `years_per_step` years, so another interruption loses at most one batch.
    """
    result_folders = ResultFolders(panel_df.sparkSession, output_path)
    pending_years = sorted(set(years) - set(result_folders.finished_years()))
    for start in range(0, len(pending_years), years_per_step):
        batch_years = pending_years[start : start + years_per_step]
        _log.info("clustering %s", batch_years)
        with staging_scope():
            batch_df = filter_periods(points(panel_df, years), batch_years)
            if not batch_df.isEmpty():
                result_folders.replace_years(
                    cluster_by_period(batch_df, years=years, linkage=linkage),
                    gathered=True,
                )
    return pending_years
