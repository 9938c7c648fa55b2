"""Changes in clusters and their membership over time.

The input is a membership table of country, year and label, with one row per country and year. A
window partitioned by country therefore holds at most one row per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.moments import mean
from cohortree.operators.components import connected_components
from cohortree.operators.joins import join_lookup, join_summary
from cohortree.scratch import stage


def cluster_transitions(memberships: DataFrame) -> DataFrame:
    """Count countries by from_label and to_label (null if absent) for each pair of consecutive years in the data."""
    year_window = Window.partitionBy("year")
    has_both_years = (F.count("from_label").over(year_window) > 0) & (
        F.count("to_label").over(year_window) > 0
    )
    transitions = (
        _count_transitions(memberships)
        .withColumn("_present", has_both_years)
        .filter("_present")
    )
    return transitions.select(
        F.col("year").cast("int"), "from_label", "to_label", "n_countries"
    )


def cluster_stability(memberships: DataFrame) -> DataFrame:
    """Compute rand_index and adjusted_rand between each year and the next, over the n_countries present in both.

    Pair counts are derived from the transition counts, so country pairs are never materialised.
    """
    transitions = _count_transitions(memberships).filter(
        "from_label IS NOT NULL AND to_label IS NOT NULL"
    )
    size = F.col("n_countries").cast("decimal(19, 0)")

    def count_ordered_pairs(*columns: str) -> Column:
        return size * (
            F.sum("n_countries").over(Window.partitionBy("year", *columns)) - 1
        )

    counts = {
        "pairs": count_ordered_pairs(),
        "before": count_ordered_pairs("from_label"),
        "after": count_ordered_pairs("to_label"),
        "kept": size * (size - 1),
    }
    sums = (
        transitions.withColumns(counts)
        .groupBy("year")
        .agg(*[F.sum(c).alias(c) for c in ("n_countries", *counts)])
    )
    # Decimals keep the counts exact, so degenerate cases where the adjusted Rand index is 0/0 can be detected.
    expected_sql = "double(before) * double(after) / double(pairs)"
    return sums.filter("n_countries > 1").selectExpr(
        "int(year) AS year",
        "n_countries",
        "double(pairs - before - after + 2 * kept) / double(pairs) AS rand_index",
        f"""if(before = after AND before IN (0, pairs), 1d,
               (double(kept) - {expected_sql}) / (double(before + after) / 2 - {expected_sql})) AS adjusted_rand""",
    )


def cluster_lineage(memberships: DataFrame) -> DataFrame:
    """Return each cluster's n_countries and previous_label, and the origin_year and origin_label of its lineage.

    A cluster is linked to one from the previous year if their shared countries make up more than half of each.
    """
    transitions = _count_transitions(memberships).withColumnRenamed(
        "n_countries", "shared"
    )
    sizes = {
        f"{side}_size": F.sum("shared").over(
            Window.partitionBy("year", f"{side}_label")
        )
        for side in ("from", "to")
    }
    predecessor = F.expr(
        "CASE WHEN 2 * shared > greatest(from_size, to_size) THEN from_label END"
    )
    incoming = transitions.withColumns(sizes).filter("to_label IS NOT NULL")
    clusters = incoming.groupBy(
        F.expr("int(year + 1) AS year"), F.expr("to_label AS label")
    )
    clusters = stage(
        clusters.agg(
            F.sum("shared").alias("n_countries"),
            F.max(predecessor).alias("previous_label"),
        )
    )

    # Pack the year into the high bits and the label into the low bits, so a lineage's minimum node ID is its origin.
    def node_id(year: str, label: str) -> Column:
        return F.expr(f"shiftleft(bigint({year}), 32) + {label} + {2**31}")

    edges = clusters.filter("previous_label IS NOT NULL").select(
        F.col("year").alias("place"),
        node_id("year", "label").alias("a"),
        node_id("year - 1", "previous_label").alias("b"),
    )
    lineages = clusters.withColumn("node", node_id("year", "label")).join(
        connected_components(edges), "node", "left"
    )
    return lineages.withColumn("origin", F.coalesce("component", "node")).selectExpr(
        *clusters.columns,
        "int(shiftright(origin, 32)) AS origin_year",
        f"int((origin & {2**32 - 1}) - {2**31}) AS origin_label",
    )


def tier_spells(memberships: DataFrame, feature: str = "co2") -> DataFrame:
    """Return each country's runs of consecutive years in the same tier: first_year, last_year, tier and n_years.

    Each year's clusters are ranked by their mean `feature`: the first is low, the last high and the rest middle.
    """
    memberships = stage(memberships.select("country", "year", "label", feature))
    year_window = Window.partitionBy("year")
    rank = F.row_number().over(year_window.orderBy("level", "label"))
    tier = (
        F.when(rank == 1, "low")
        .when(rank == F.count("*").over(year_window), "high")
        .otherwise("middle")
    )
    cluster_means = memberships.groupBy("year", "label").agg(
        mean(feature).alias("level")
    )
    tiered = join_summary(
        memberships,
        cluster_means.select("year", "label", tier.alias("tier")),
        ["year", "label"],
    )
    spell_id = F.col("year").cast("long") - F.row_number().over(
        Window.partitionBy("country", "tier").orderBy("year")
    )
    by_spell = tiered.withColumn("spell", spell_id).groupBy("country", "tier", "spell")
    return by_spell.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("n_years"),
    ).select("country", "first_year", "last_year", "tier", "n_years")


def lifelong_peers(memberships: DataFrame) -> DataFrame:
    """Group countries with identical cluster histories and return each country's n_years, peer_group and group_size."""
    history = F.sort_array(F.collect_list(F.struct("year", "label")))
    history_hashes = memberships.groupBy("country").agg(
        F.count("*").cast("int").alias("n_years"),
        F.unhex(F.sha2(F.to_json(history), 256)).alias("history"),
    )
    history_hashes = stage(history_hashes)
    groups = history_hashes.groupBy("history").agg(
        F.min("country").alias("peer_group"), F.count("*").alias("group_size")
    )
    return join_lookup(history_hashes, groups, ["history"]).drop("history")


def _count_transitions(memberships: DataFrame) -> DataFrame:
    """Count countries by `year`, from_label (that year) and to_label (the next year). Either label may be null."""
    country_window = Window.partitionBy("country").orderBy("year")
    year, label = F.col("year"), F.col("label")
    with_next = memberships.withColumn("year", year.cast("long")).select(
        "year",
        "label",
        F.when(
            F.lead(year).over(country_window) == year + 1,
            F.lead(label).over(country_window),
        ).alias("next_label"),
        F.lag(year).over(country_window).eqNullSafe(year - 1).alias("was_present"),
    )
    outgoing = "named_struct('year', year, 'from_label', label, 'to_label', next_label)"
    incoming = (
        "named_struct('year', year - 1, 'from_label', int(NULL), 'to_label', label)"
    )
    transitions = with_next.selectExpr(
        f"inline(if(was_present, array({outgoing}), array({outgoing}, {incoming})))"
    )
    return transitions.groupBy("year", "from_label", "to_label").agg(
        F.count("*").alias("n_countries")
    )
