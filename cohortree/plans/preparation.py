"""Preparation jobs: build a single forward-filled panel from wide CO2 and GDP files.

Step order matters. Unrecognised codes and zeros are dropped before the forward fill, so they are neither
propagated nor filled. Rows are numbered before the last incomplete rows are dropped, so the index
can have gaps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.concurrency import run_concurrently
from cohortree.operators.cleaning import (
    drop_incomplete_rows,
    drop_missing_names,
    drop_zero_values,
    filter_periods,
    rescale_measure,
)
from cohortree.operators.countries import keep_known_codes
from cohortree.operators.filling import forward_fill
from cohortree.operators.joins import ManyToManyJoin
from cohortree.operators.ordering import (
    SLICE_COL,
    RangeSlices,
    last_non_null,
    number_sorted_rows,
)
from cohortree.operators.quality import null_profile
from cohortree.operators.reshape import unpivot_indicators
from cohortree.panel import FEATURES, GDP_UNIT, KEY
from cohortree.scratch import stage, staging_scope
from cohortree.sources.panel_csv import COLUMN_TYPES, read_panel_csv, write_panel_csv
from cohortree.sources.tables import LINES_SCHEMA
from cohortree.sources.text_files import read_lines, write_report
from cohortree.sources.wide_csv import parse_wide_lines, read_wide

_log = logging.getLogger(__name__)

CELL_ORDER = ("country", "year", "line_id")

COUNTRY_PREVIEW_YEAR = 2010
GROUP_PREVIEW_YEAR = 2018


def unpivot_wide_tables(
    co2_df: DataFrame, gdp_df: DataFrame, registry_df: DataFrame | None = None
) -> DataFrame:
    """Unpivot both tables to one row per cell. If a registry is given, keep only GDP rows of recognised countries."""
    return unpivot_indicators(
        {
            "co2": co2_df,
            "gdp": (
                gdp_df if registry_df is None else keep_known_codes(gdp_df, registry_df)
            ),
        }
    )


def filter_usable_cells(cells: DataFrame) -> DataFrame:
    """Drop cells with a missing country name or a zero amount, which are excluded from the forward fill."""
    return drop_zero_values(drop_missing_names(cells), "amount")


def fill_cells(
    cells: DataFrame, within_country: bool = False, trace: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each indicator's missing amounts in `CELL_ORDER`.

    A country's leading nulls take the previous country's last value, unless `within_country` is set.
    """
    partition_cols = (
        ["indicator_name", "country"] if within_country else ["indicator_name"]
    )
    return forward_fill(
        filter_usable_cells(cells),
        "amount",
        [name for name in CELL_ORDER if name not in partition_cols],
        partition_cols,
        trace,
    )


def join_indicators(cells: DataFrame) -> DataFrame:
    """Join CO2 and GDP cells many-to-many on country and year, giving co2_line_id, co2, gdp_line_id and gdp."""
    return ManyToManyJoin(*_split_by_indicator(cells), KEY).join(
        *_split_by_indicator(cells)
    )


def _split_by_indicator(cells: DataFrame) -> list[DataFrame]:
    return [
        cells.filter(F.col("indicator_name") == name).selectExpr(
            *KEY, f"line_id AS {name}_line_id", f"amount AS {name}"
        )
        for name in FEATURES
    ]


def build_panel(cells: DataFrame, within_country: bool = False) -> DataFrame:
    """Build a sorted panel from the cells, with columns row_index, country, year, co2 and gdp.

    The cells are shuffled once, unless a join key is so skewed that it must be split across tasks.
    """
    spark = cells.sparkSession
    cells = stage(filter_usable_cells(cells))
    join_plan, pairs_df = run_concurrently(
        spark,
        partial(ManyToManyJoin, *_split_by_indicator(cells), KEY),
        partial(sorted_pairs, cells, within_country),
    )
    if join_plan.splits_keys:
        pairs_df = join_plan.join(
            *_split_by_indicator(fill_cells(cells, within_country))
        )
        pairs_df = pairs_df.orderBy(*KEY, "co2_line_id", "gdp_line_id")
    indexed_df = number_sorted_rows(
        rescale_measure(drop_incomplete_rows(pairs_df, ["gdp"]), "gdp", GDP_UNIT),
        "row_index",
    )
    return drop_incomplete_rows(indexed_df, ["co2"]).select(*COLUMN_TYPES)


def sorted_pairs(cells: DataFrame, within_country: bool = False) -> DataFrame:
    """Forward-fill and pair both indicators in one set of sorted range slices, which never split a (country, year) key."""
    usable_df = filter_usable_cells(cells)
    partition_cols = ["country"] if within_country else []
    is_indicator = {name: F.col("indicator_name") == name for name in FEATURES}
    fill_aggs = {
        name: last_non_null(F.when(is_indicator[name], F.col("amount")))
        for name in FEATURES
    }
    filled_df = RangeSlices.fit(usable_df, KEY).with_running(
        usable_df, CELL_ORDER[len(partition_cols) :], partition_cols, **fill_aggs
    )
    collect_aggs = [
        F.collect_list(F.when(is_indicator[name], F.struct("line_id", name))).alias(
            name
        )
        for name in FEATURES
    ]
    pairs_df = (
        filled_df.groupBy(SLICE_COL, *KEY)
        .agg(*collect_aggs)
        .drop(SLICE_COL)
        .sortWithinPartitions(*KEY)
    )
    for name in FEATURES:
        pairs_df = pairs_df.withColumn(name, F.explode(F.sort_array(name)[name]))
    return pairs_df


def preparation_funnel(
    co2_df: DataFrame, gdp_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Count cells by preparation outcome for each indicator and year. The counts sum to the number of input lines."""
    recognised_df = unpivot_wide_tables(co2_df, gdp_df, registry_df)
    filled_df = fill_cells(
        recognised_df.withColumn("observed", F.col("amount").isNotNull()),
        trace=["country"],
    )
    name_status_sql = "if(country != '', 'named', 'nameless')"
    fill_status_sql = """CASE WHEN observed THEN 'observed' WHEN donor_country = country THEN 'filled_own'
                      WHEN donor_country != country THEN 'filled_other' ELSE 'unfilled' END"""
    outcomes_df = (
        unpivot_wide_tables(co2_df, gdp_df)
        .selectExpr("indicator_name", "year", f"{name_status_sql} AS fate")
        .union(
            drop_missing_names(recognised_df)
            .filter("amount = 0")
            .selectExpr("indicator_name", "year", "'zero'")
        )
        .union(filled_df.selectExpr("indicator_name", "year", fill_status_sql))
    )
    recognised_outcomes = ("zero", "observed", "filled_own", "filled_other", "unfilled")
    return outcomes_df.groupBy("indicator_name", "year").agg(
        F.count_if(outcomes_df.fate == "nameless").alias("n_nameless"),
        (
            F.count_if(outcomes_df.fate == "named")
            - F.count_if(outcomes_df.fate.isin(*recognised_outcomes))
        ).alias("n_unknown_code"),
        *[
            F.count_if(outcomes_df.fate == outcome).alias(f"n_{outcome}")
            for outcome in recognised_outcomes
        ],
    )


def compare_preparations(
    co2_df: DataFrame, gdp_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Return the keys whose row count or maximum GDP differs between the panels with and without country groups."""
    variants = {
        "countries": unpivot_wide_tables(co2_df, gdp_df, registry_df),
        "groups": unpivot_wide_tables(co2_df, gdp_df),
    }
    # The registry only filters GDP, so the two panels share their CO2 cells.
    series_df = variants["groups"].filter("indicator_name = 'co2'")
    for name, cells in variants.items():
        series_df = series_df.union(
            cells.filter("indicator_name = 'gdp'").withColumn(
                "indicator_name", F.lit(name)
            )
        )
    filled_df = rescale_measure(
        drop_incomplete_rows(fill_cells(series_df), ["amount"]), "amount", GDP_UNIT
    )
    amounts = {
        name: F.when(F.col("indicator_name") == name, F.col("amount"))
        for name in ("co2", *variants)
    }
    key_stats_df = filled_df.groupBy(*KEY).agg(
        *[
            (F.count(amounts["co2"]) * F.count(amounts[name])).alias(f"rows_{name}")
            for name in variants
        ],
        *[F.max(amounts[name]).alias(f"gdp_{name}") for name in variants],
    )
    difference_sql = """CASE WHEN rows_countries = 0 THEN 'groups_only' WHEN rows_countries != rows_groups THEN 'row_count'
                         WHEN gdp_countries != gdp_groups THEN 'gdp' END AS difference"""
    comparison_df = key_stats_df.filter("rows_groups > 0").selectExpr(
        *KEY, difference_sql, *key_stats_df.drop(*KEY).columns
    )
    return comparison_df.filter("difference IS NOT NULL")


def run_preparation(
    spark: SparkSession,
    co2_path: str,
    gdp_path: str,
    output_path: str,
    registry_df: DataFrame | None = None,
    within_country: bool = False,
    infinite: bool = False,
) -> DataFrame:
    """Build the panel from two wide CSV or Parquet inputs, write it, and read it back.

    Country groups are kept if no registry is given. Under `output_path`, writes the `panel`, a `quarantine`
    of malformed lines, a `missing_cells` report on the inputs, and a `preview` of one year's points for a
    scatter plot. For `infinite`, see `read_wide_csv`.
    """
    with staging_scope():
        inputs = run_concurrently(
            spark,
            *[
                partial(read_wide, spark, path, infinite)
                for path in (co2_path, gdp_path)
            ],
        )
        co2_df, gdp_df = (wide_input.table for wide_input in inputs)

        def write_quarantine() -> None:
            inputs[0].rejected.union(inputs[1].rejected).write.parquet(
                f"{output_path}/quarantine", "overwrite"
            )
            if (
                not spark.read.schema(LINES_SCHEMA)
                .parquet(f"{output_path}/quarantine")
                .isEmpty()
            ):
                _log.warning(
                    "damaged lines were left out; see %s/quarantine", output_path
                )

        def report_missing_cells() -> None:
            null_profile_df = null_profile(
                {"co2": co2_df.drop("line_id"), "gdp": gdp_df.drop("line_id")}
            )
            write_report(null_profile_df, f"{output_path}/missing_cells")

        def write_preview(panel_df: DataFrame) -> None:
            preview_df = filter_periods(
                panel_df,
                [GROUP_PREVIEW_YEAR if registry_df is None else COUNTRY_PREVIEW_YEAR],
            )
            scatter_df = preview_df.selectExpr(
                "year", "co2 AS x", "gdp AS y", "country AS hover"
            )
            scatter_df.write.parquet(f"{output_path}/preview", "overwrite")

        def write_panel() -> None:
            panel_df = build_panel(
                unpivot_wide_tables(co2_df, gdp_df, registry_df), within_country
            )
            write_rows = partial(
                write_panel_csv, panel_df, f"{output_path}/panel", in_order=True
            )
            run_concurrently(spark, write_rows, partial(write_preview, panel_df))

        run_concurrently(spark, write_quarantine, report_missing_cells, write_panel)
    return read_panel_csv(spark, f"{output_path}/panel")


def ingest_wide_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse raw wide-format lines into cells. Rejected lines are quarantined with their source file and reason."""
    parsed = parse_wide_lines(lines_df)
    parsed.rejected.write.parquet(quarantine_path, "overwrite")
    return parsed.cells


def run_preparation_from_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Build the panel, including country groups, from multiple wide files with different year columns.

    Writes the `panel` and the `quarantine` under `output_path`, and returns the written panel.
    """
    with staging_scope():
        lines_df = read_lines(spark, input_path, numbered=True)
        cells = ingest_wide_lines(lines_df, f"{output_path}/quarantine").drop("code")
        write_panel_csv(build_panel(cells), f"{output_path}/panel", in_order=True)
    return read_panel_csv(spark, f"{output_path}/panel")
