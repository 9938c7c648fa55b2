"""Data quality checks for missing, duplicate and invalid input."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import all_finite, is_finite, nan_to_null, total
from cohortree.operators.cleaning import drop_incomplete_rows
from cohortree.operators.joins import join_lookup
from cohortree.operators.reshape import get_year_columns
from cohortree.panel import FEATURES, KEY

_YEARS_PER_MASK = 64


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count n_cells and n_missing (null or NaN) per table_name and column_name, plus a `total` row per table."""
    profiles = (
        _count_missing_cells(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _count_missing_cells(df: DataFrame) -> DataFrame:
    missing_predicates = [
        (
            f"`{name}` IS NULL OR isnan(`{name}`)"
            if dtype in ("float", "double")
            else f"`{name}` IS NULL"
        )
        for name, dtype in df.dtypes
    ]
    missing_counts_sql = ", ".join(
        f"count_if({predicate})" for predicate in missing_predicates
    )
    counts_df = df.selectExpr(
        "count(*) AS lines", f"array({missing_counts_sql}) AS gaps"
    )
    exploded_df = counts_df.selectExpr(
        "lines", "posexplode(array_append(gaps, aggregate(gaps, 0L, (a, b) -> a + b)))"
    )
    return exploded_df.select(
        F.get(F.lit([*df.columns, "total"]), F.col("pos")).alias("column_name"),
        F.expr(
            f"lines * if(pos < {len(missing_predicates)}, 1, {len(missing_predicates)})"
        ).alias("n_cells"),
        F.col("col").alias("n_missing"),
    )


def period_row_counts(panel: DataFrame, expected_years: range) -> DataFrame:
    """Count n_rows, n_countries, n_points and n_distinct_points per year, zero-filling missing expected years."""
    point = F.when(
        all_finite(FEATURES), F.struct(*[F.col(name) + 0.0 for name in FEATURES])
    )
    counts_df = (
        drop_incomplete_rows(panel, ["year"])
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("country").alias("n_countries"),
            F.count(point).alias("n_points"),
            F.count_distinct(point).alias("n_distinct_points"),
        )
    )
    calendar_df = panel.sparkSession.range(
        expected_years.start, expected_years.stop, expected_years.step, 1
    ).selectExpr("int(id) AS year")
    return counts_df.join(calendar_df, "year", "full").fillna(0)


def duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return duplicate (country, year) keys with their n_rows, n_versions, first_row_id and last_row_id."""
    by_key = drop_incomplete_rows(panel, KEY).groupBy(*KEY)
    return by_key.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(
            F.struct(*[nan_to_null(name) + 0.0 for name in FEATURES])
        ).alias("n_versions"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    ).filter("n_rows > 1")


def with_rejection_reason(panel: DataFrame) -> DataFrame:
    """Add the first `reason` for excluding each row from clustering, or null if the row is valid."""
    reason = (
        F.when(F.col("country").isNull() | (F.col("country") == ""), "no_country")
        .when(F.col("year").isNull(), "no_year")
        .when(~is_finite("co2"), "bad_co2")
        .when(~is_finite("gdp"), "bad_gdp")
        .when((F.col("co2") == 0) | (F.col("gdp") == 0), "zero_value")
    )
    key_stats_df = (
        panel.filter(reason.isNull())
        .groupBy(*KEY)
        .agg(F.count("*").alias("_rows"), F.max("row_id").alias("_last"))
    )
    joined_df = join_lookup(panel, key_stats_df.filter("_rows > 1"), KEY, "left")
    return joined_df.select(
        *panel.columns,
        reason.when(F.col("row_id") < F.col("_last"), "superseded").alias("reason"),
    )


def indicator_coverage(co2_df: DataFrame, gdp_df: DataFrame) -> DataFrame:
    """Report per country which wide tables contain it, its row counts, and the years observed in each and in both.

    Each row's observed years are packed into bitmasks, so only a few integers per row are shuffled.
    """
    tables = {"co2": co2_df, "gdp": gdp_df}
    years = sorted({*get_year_columns(co2_df), *get_year_columns(gdp_df)})
    year_chunks = [
        years[start : start + _YEARS_PER_MASK]
        for start in range(0, len(years), _YEARS_PER_MASK)
    ]

    def encode_year_masks(side: str, wide_df: DataFrame) -> DataFrame:
        year_cols = get_year_columns(wide_df)
        observed_sql = {
            year: f"{name} != 0 AND NOT isnan({name})"
            for year, name in year_cols.items()
        }
        masks = (
            " | ".join(
                f"if({observed_sql.get(year, 'false')}, shiftleft(1L, {bit}), 0L)"
                for bit, year in enumerate(chunk)
            )
            for chunk in year_chunks
        )
        return wide_df.selectExpr(
            "country_name AS country",
            f"'{side}' AS side",
            f"array({', '.join(masks)}) AS masks",
        )

    def merge_masks(side: str) -> list[Column]:
        return [
            F.expr(f"bit_or(if(side = '{side}', masks[{i}], 0L))")
            for i in range(len(year_chunks))
        ]

    def count_years(masks: list[Column]) -> Column:
        return total(F.bit_count(mask) for mask in masks)

    masks_df = (
        encode_year_masks("co2", co2_df)
        .unionByName(encode_year_masks("gdp", gdp_df))
        .filter("country IS NOT NULL")
    )
    counts_df = masks_df.groupBy("country").agg(
        *[F.count_if(F.col("side") == side).alias(f"{side}_lines") for side in tables],
        *[count_years(merge_masks(side)).alias(f"{side}_years") for side in tables],
        count_years([a.bitwiseAND(b) for a, b in zip(*map(merge_masks, tables))]).alias(
            "shared_years"
        ),
    )
    side = (
        F.when(counts_df.gdp_lines == 0, "co2_only")
        .when(counts_df.co2_lines == 0, "gdp_only")
        .otherwise("both")
    )
    return counts_df.select("country", side.alias("side"), *counts_df.columns[1:])
