"""Joins and aggregations that link rows to map regions by the `iso_a3` country code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.operators.joins import LookupTable, join_lookup

UNKNOWN_CONTINENT = "unknown"
_EXCLUDED_REGION = "Antarctica"


def get_mappable_regions(shapes_df: DataFrame) -> DataFrame:
    """Return the shapes to draw: all populated regions except Antarctica."""
    is_populated = (F.col("pop_est") > 0) & ~F.isnan("pop_est")
    return shapes_df.filter(is_populated & ~F.col("name").eqNullSafe(_EXCLUDED_REGION))


def join_regions(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Inner join to the regions on `iso_a3`, returning one row per input row and matching region."""
    return join_lookup(df, regions_df, ["iso_a3"])


def with_continent(df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Add the `continent` of the first shape matching each row's country code."""
    continents_df = shapes_df.groupBy("iso_a3").agg(
        F.min_by("continent", "shape_id").alias("continent")
    )
    return join_lookup(df, continents_df, ["iso_a3"], "left").fillna(
        UNKNOWN_CONTINENT, "continent"
    )


def compute_map_coverage(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Full outer join the regions (left) to each year's rows (right), returning year, side, shape_id, row_id, iso_a3.

    Implemented as two left joins because those can distribute a skewed join key across tasks.
    """
    region_lookup = LookupTable(regions_df.select("shape_id", "iso_a3"))
    side = F.when(F.col("shape_id").isNull(), "right_only").otherwise("both")
    joined_df = region_lookup.join(df, ["iso_a3"], "left").select(
        "year", side.alias("side"), "shape_id", "row_id", "iso_a3"
    )

    all_years = df.agg(F.collect_set("year")).scalar()
    covered_years_df = df.groupBy("iso_a3").agg(F.collect_set("year").alias("drawn_in"))
    missing_years = F.array_except(all_years, F.coalesce("drawn_in", F.array()))
    unmatched_df = join_lookup(
        region_lookup.table, covered_years_df, ["iso_a3"], "left"
    ).withColumn("blank_in", missing_years)
    unmatched_df = unmatched_df.select(
        F.explode("blank_in").alias("year"),
        F.lit("left_only").alias("side"),
        "shape_id",
        "iso_a3",
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def cluster_population(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute n_shapes, population and share of the continent's population per year, label and continent."""
    regions_df = regions_df.fillna(UNKNOWN_CONTINENT, "continent")
    country_totals_df = regions_df.groupBy("iso_a3", "continent").agg(
        F.count("*").alias("shapes"), F.sum("pop_est").alias("people")
    )
    matched_df = join_lookup(
        df.select("year", "label", "iso_a3").distinct(), country_totals_df, ["iso_a3"]
    )
    cluster_totals_df = matched_df.groupBy("year", "label", "continent").agg(
        F.sum("shapes").alias("n_shapes"), F.sum("people").alias("population")
    )
    continent_totals_df = regions_df.groupBy("continent").agg(
        F.sum("pop_est").alias("everyone")
    )
    share = (F.col("population") / F.col("everyone")).alias("population_share")
    return cluster_totals_df.join(continent_totals_df, "continent").select(
        *cluster_totals_df.columns, share
    )
