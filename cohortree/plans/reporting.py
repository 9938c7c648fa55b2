"""Reporting jobs: build map and scatter plot tables from labelled results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.concurrency import run_concurrently
from cohortree.functions.display import BASE_COLOUR, cluster_colour
from cohortree.functions.numbers import is_finite
from cohortree.operators.cleaning import filter_periods
from cohortree.operators.cluster_metrics import cluster_counts
from cohortree.operators.countries import build_name_index, resolve_iso_code
from cohortree.operators.joins import join_summary
from cohortree.operators.ordering import number_rows
from cohortree.operators.regions import join_regions, get_mappable_regions
from cohortree.panel import FEATURES, REPORTED_YEARS, points
from cohortree.scratch import staging_scope
from cohortree.sources.partitioned import write_partitioned
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.tables import read_table


@dataclass(frozen=True)
class Atlas:
    """Lookup tables that resolve country names to map regions."""

    registry: DataFrame
    aliases: DataFrame
    shapes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Atlas:
        """Read the standard tables country_registry, country_aliases and world_shapes."""
        table_names = ("country_registry", "country_aliases", "world_shapes")
        return cls(*(read_table(spark, folder, name) for name in table_names))

    @property
    def regions(self) -> DataFrame:
        """The shapes rendered on the map."""
        return get_mappable_regions(self.shapes)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Resolve each row's country to an ISO code, adding the iso_a3 and matched_by columns."""
        return resolve_iso_code(
            df, "country", build_name_index(self.registry, self.aliases)
        )


def filter_reported_rows(
    results_df: DataFrame, years: range = REPORTED_YEARS
) -> DataFrame:
    """Return the rows in `years` that are assigned to a cluster."""
    return filter_periods(results_df, years).filter(F.col("label") >= 0)


def map_layer(
    results_df: DataFrame, geo_tables: Atlas, years: range = REPORTED_YEARS
) -> DataFrame:
    """Join each labelled row to every region of its country, adding geometry, colour and caption.

    The caption counts all clusters in the year, including those with no region on the map.
    """
    reported_df = filter_reported_rows(results_df, years)
    captioned_df = join_summary(reported_df, cluster_counts(reported_df), ["year"])
    mapped_df = join_regions(
        geo_tables.with_codes(captioned_df),
        geo_tables.regions.select("iso_a3", "shape_id", "geometry"),
    )
    colour = cluster_colour(F.col("label")).alias("colour")
    return mapped_df.select(
        "row_id",
        "shape_id",
        "year",
        "country",
        "iso_a3",
        "label",
        colour,
        "caption",
        "geometry",
    )


def scatter_series(results_df: DataFrame, years: range = REPORTED_YEARS) -> DataFrame:
    """Return one row per labelled point with its series, draw_order within the year, x, y, hover text and colour."""
    ordered_df = number_rows(
        points(filter_reported_rows(results_df, years)),
        "draw_order",
        ["label", "row_id"],
        ["year"],
    )
    return ordered_df.withColumn("colour", cluster_colour(F.col("label"))).selectExpr(
        "row_id",
        "year",
        "string(label) AS series",
        "draw_order",
        "co2 AS x",
        "gdp AS y",
        "country AS hover",
        "colour",
    )


def summarise_result_folders(
    spark: SparkSession, results_path: str, years: range = REPORTED_YEARS
) -> DataFrame:
    """Return n_rows, n_countries, n_labelled and the sum of each feature's finite values for each year's folder."""
    by_year = ResultFolders(spark, results_path).read(years).groupBy("year")
    return by_year.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("country").alias("n_countries"),
        F.count("label").alias("n_labelled"),
        *[
            F.sum(F.when(is_finite(name), F.col(name))).alias(f"{name}_sum")
            for name in FEATURES
        ],
    )


def run_map_report(
    spark: SparkSession,
    results_path: str,
    geo_tables: Atlas,
    output_path: str,
    years: range = REPORTED_YEARS,
) -> DataFrame:
    """Write the white `base` map of all regions and the coloured `layer` by year under `output_path`; return the layer."""
    base_df = geo_tables.regions.withColumn("colour", F.lit(BASE_COLOUR))
    with staging_scope():
        results_df, _ = run_concurrently(
            spark,
            lambda: ResultFolders(spark, results_path).read_identified(years),
            lambda: base_df.write.parquet(f"{output_path}/base", "overwrite"),
        )
        return _publish(
            map_layer(results_df, geo_tables, years), f"{output_path}/layer"
        )


def run_scatter_report(
    spark: SparkSession,
    results_path: str,
    output_path: str,
    years: range = REPORTED_YEARS,
) -> DataFrame:
    """Write the scatter series to `output_path`, partitioned by year, and return them."""
    with staging_scope():
        return _publish(
            scatter_series(
                ResultFolders(spark, results_path).read_identified(years), years
            ),
            output_path,
        )


def _publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` partitioned by year and read it back. The input is already grouped by year, so no shuffle is needed."""
    write_partitioned(df, path, "year")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
