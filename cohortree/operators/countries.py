"""Matching country names and codes against the registry.

Strings are compared in lower case, with no trimming or Unicode normalisation. Each lookup table is
deduplicated on its join key first, so that joins never fan out.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.operators.joins import join_lookup
from cohortree.operators.spelling import find_fuzzy_matches
from cohortree.scratch import stage

NO_MATCH = "none"


def build_code_index(registry: DataFrame) -> DataFrame:
    """Build the lookup table for a file's country codes, matching on registry code and falling back to common name."""
    return _build_index(
        {
            field: registry.select(field, "alpha_3")
            for field in ("alpha_3", "common_name")
        }
    )


def build_name_index(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the lookup table for country names, matching on official name, then common name, then alias."""
    registry_sources = {
        field: registry.select(field, "alpha_3") for field in ("name", "common_name")
    }
    return _build_index(
        {**registry_sources, "alias": aliases.select("alias_name", "alpha_3")}
    )


def resolve_iso_code(df: DataFrame, column: str, index: DataFrame) -> DataFrame:
    """Look up `column` in `index` and add `iso_a3` (null if unmatched) and `matched_by`."""
    matched = join_lookup(
        df.withColumn("spelling", F.lower(column)), index, ["spelling"], "left"
    )
    return matched.select(
        *df.columns,
        "iso_a3",
        F.coalesce("matched_by", F.lit(NO_MATCH)).alias("matched_by"),
    )


def keep_known_codes(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows whose `code` matches a registry country, which drops multi-country aggregates."""
    keyed = df.withColumn("spelling", F.lower("code"))
    return join_lookup(
        keyed, build_code_index(registry).select("spelling"), ["spelling"], "left_semi"
    ).drop("spelling")


def find_unresolved_names(df: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return each `country` missing from the name index, with its n_rows, first_year and last_year."""
    by_country = df.filter(F.col("country").isNotNull()).groupBy("country")
    country_stats = by_country.agg(
        F.count("*").alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return country_stats.join(
        name_index, F.lower("country") == F.col("spelling"), "left_anti"
    )


def suggest_aliases(
    df: DataFrame, registry: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each unresolved country's closest registry match within edit distance 2: iso_a3, registry_name, edits."""
    unresolved = find_unresolved_names(df, build_name_index(registry, aliases))
    unresolved = stage(unresolved.select("country", F.lower("country").alias("typed")))
    names = registry.select(
        F.explode(F.array_compact(F.array("name", "common_name"))).alias("text"), "*"
    )
    entries = names.groupBy(F.lower("text").alias("known")).agg(
        F.min(F.struct("alpha_3", "name")).alias("entry")
    )
    matches = find_fuzzy_matches(
        unresolved.select("typed").distinct(), entries.select("known")
    ).join(entries, "known")
    best_matches = matches.groupBy("typed").agg(
        F.min(F.struct("edits", "entry")).alias("best")
    )
    return unresolved.join(best_matches, "typed").selectExpr(
        "country",
        "best.entry.alpha_3 AS iso_a3",
        "best.entry.name AS registry_name",
        "best.edits",
    )


def _build_index(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (spelling, iso_a3, matched_by) row per spelling, preferring the first source, then the lowest code."""
    ranked = (
        source_df.toDF("text", "iso_a3").withColumns(
            {"rank": F.lit(rank), "matched_by": F.lit(source)}
        )
        for rank, (source, source_df) in enumerate(sources.items())
    )
    candidates = reduce(DataFrame.unionByName, ranked).filter(F.col("text").isNotNull())
    best_match = F.min(F.struct("rank", "iso_a3", "matched_by")).alias("best")
    deduplicated = candidates.groupBy(F.lower("text").alias("spelling")).agg(best_match)
    return deduplicated.select("spelling", "best.iso_a3", "best.matched_by")
