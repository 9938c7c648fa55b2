"""Queries for maps and scatter plots of saved results, and for matching country names to map regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.functions import display
from cohortree.operators import cluster_metrics, countries, regions
from cohortree.operators.cleaning import drop_incomplete_rows, filter_periods
from cohortree.operators.cluster_metrics import CLUSTER_KEY
from cohortree.panel import FEATURES, REPORTED_YEARS, filter_labelled_points
from cohortree.plans import end_to_end, reporting
from cohortree.plans.reporting import Atlas
from cohortree.scratch import new_scratch_location
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.tables import read_table, get_table_location

SAMPLE_PER_CLUSTER = 200


def indicators_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Run preparation, clustering and reporting end to end, from the wide tables to yearly map layers."""
    co2_location = get_table_location(folder, "co2_wide")
    gdp_location = get_table_location(folder, "gdp_wide")
    layer_df = end_to_end.run_for_countries(
        spark,
        co2_location,
        gdp_location,
        Atlas.read(spark, folder),
        new_scratch_location(spark, "countries"),
    )
    return layer_df.drop("geometry").withColumnRenamed("row_id", "row_index")


def map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full map job, from yearly result folders to each year's coloured, captioned regions."""
    results_location = _write_yearly_folders(spark, folder)
    geo_tables = Atlas.read(spark, folder)
    return reporting.run_map_report(
        spark, results_location, geo_tables, new_scratch_location(spark, "map")
    ).drop("geometry")


def scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full scatter plot job, from yearly result folders to ordered, coloured series of points."""
    return reporting.run_scatter_report(
        spark,
        _write_yearly_folders(spark, folder),
        new_scratch_location(spark, "scatter"),
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of each saved cluster, small enough for an interactive plot."""
    sample_df = cluster_metrics.sample_clusters(
        filter_labelled_points(_read_saved_results(spark, folder)), SAMPLE_PER_CLUSTER
    )
    return sample_df.select(
        *CLUSTER_KEY, "sample_no", "row_id", "country", *FEATURES, "weight"
    )


def cluster_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plot colour for each saved row."""
    colour = display.cluster_colour(F.col("label")).alias("colour")
    return reporting.filter_reported_rows(_read_saved_results(spark, folder)).select(
        "row_id", *CLUSTER_KEY, colour
    )


def period_caption(spark: SparkSession, folder: str) -> DataFrame:
    """Return the caption for each year's map."""
    return cluster_metrics.cluster_counts(
        reporting.filter_reported_rows(_read_saved_results(spark, folder))
    )


def sort_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the saved rows into plotting order."""
    return reporting.filter_reported_rows(_read_saved_results(spark, folder)).orderBy(
        *CLUSTER_KEY, "row_id"
    )


def filter_mappable_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions shown on maps."""
    return Atlas.read(spark, folder).regions.drop("geometry")


def join_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each saved row to its country's regions."""
    geo_tables = Atlas.read(spark, folder)
    joined_df = regions.join_regions(
        geo_tables.with_codes(_read_saved_results(spark, folder)),
        geo_tables.regions.drop("geometry"),
    )
    return joined_df.select(
        "row_id", "shape_id", *CLUSTER_KEY, "iso_a3", "name", "continent", "pop_est"
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report map coverage per year: matched results, unmatched results and regions with no result."""
    geo_tables = Atlas.read(spark, folder)
    return regions.compute_map_coverage(
        geo_tables.with_codes(
            filter_periods(_read_saved_results(spark, folder), REPORTED_YEARS)
        ),
        geo_tables.regions,
    )


def cluster_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the region count and population of each saved cluster by continent."""
    geo_tables = Atlas.read(spark, folder)
    members_df = drop_incomplete_rows(_read_saved_results(spark, folder), CLUSTER_KEY)
    return regions.cluster_population(
        geo_tables.with_codes(members_df), geo_tables.regions
    )


def filter_known_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each GDP row's code matches the registry; the preparation job drops unmatched rows."""
    gdp_df = read_table(spark, folder, "gdp_wide").select(
        "line_id", "country_name", "code"
    )
    return countries.resolve_iso_code(
        gdp_df,
        "code",
        countries.build_code_index(read_table(spark, folder, "country_registry")),
    )


def resolve_entity_code(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each panel row's country code and report which type of name matched."""
    return Atlas.read(spark, folder).with_codes(
        read_table(spark, folder, "panel_points").select("row_id", "country")
    )


def unresolved_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find names in the saved results that have no country code and therefore never appear on a map."""
    geo_tables = Atlas.read(spark, folder)
    return countries.find_unresolved_names(
        _read_saved_results(spark, folder),
        countries.build_name_index(geo_tables.registry, geo_tables.aliases),
    )


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unresolved panel names to registry entries to identify likely misspellings."""
    geo_tables = Atlas.read(spark, folder)
    return countries.suggest_aliases(
        read_table(spark, folder, "panel_points"),
        geo_tables.registry,
        geo_tables.aliases,
    )


def _read_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_results")


def _write_yearly_folders(spark: SparkSession, folder: str) -> str:
    """Write the saved results in the layout the report jobs expect and return their location."""
    location = new_scratch_location(spark, "results")
    ResultFolders(spark, location).overwrite(_read_saved_results(spark, folder))
    return location
