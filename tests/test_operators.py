"""Tests for the operators that replace native windows and joins on large or skewed groups."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortree.operators import ordering
from cohortree.operators.components import connected_components
from cohortree.operators.joins import ManyToManyJoin, join_lookup, join_summary
from cohortree.operators.spelling import find_fuzzy_matches
from cohortree.queries import reports
from cohortree.queries.reports_sql import COUNTRY_CODES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    make_df,
    records,
    run_sql,
)


def skewed_df(spark):
    """Build a DataFrame with one hot key and a long run of null values."""
    rng = random.Random(1)
    rows = [
        (
            i,
            rng.choice(["hot"] * 8 + [None, None, str(i % 7)]),
            None if 100 < i < 400 or i % 3 else i,
        )
        for i in range(500)
    ]
    return make_df(spark, rows, "id long, key string, value long")


@pytest.mark.parametrize("by", [[], ["key"]])
def test_sliced_windows_match_native_windows(cramped, by):
    df, value = skewed_df(cramped), F.col("value")
    actual_df = ordering.with_running(
        df,
        ["id"],
        by,
        known=ordering.last_non_null(value),
        total=ordering.preceding_sum(value),
        before=ordering.lag_value(value),
        after=ordering.lead_value(value),
    )
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = df.select(
        "*",
        F.last(value, True).over(window),
        F.zeroifnull(F.sum(value).over(window)) - F.zeroifnull(value),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        ordering.number_rows(df, "n", ["id"], by),
        df.select("*", F.row_number().over(window) - 1),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(cramped, how):
    df = skewed_df(cramped)
    lookup_df = make_df(
        cramped,
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "key string, fact int",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_skew_on_both_sides_matches_native_join(cramped, how):
    df = skewed_df(cramped).filter("id < 60")
    lookup_df = skewed_df(cramped).selectExpr("key", "value AS fact")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("count, width", [(0, 1), (5, 1), (2000, 1), (5, 20_000)])
def test_join_summary_handles_varying_row_counts_and_widths(spark, count, width):
    df = spark.range(3, 1500)
    summary_df = spark.range(count).selectExpr(
        "id", f"array(repeat('x', {width})) AS fact"
    )
    assert_same_rows(
        join_summary(df, summary_df, ["id"], "left"), df.join(summary_df, "id", "left")
    )


def test_salted_join_distributes_hot_key_across_partitions(cramped):
    joined_df = join_lookup(
        skewed_df(cramped),
        make_df(cramped, [("hot", 1)], "key string, fact int"),
        ["key"],
        "left",
    )
    tagged_df = joined_df.withColumn("task", F.spark_partition_id())
    partitions_per_key = dict(
        records(tagged_df.groupBy("key").agg(F.count_distinct("task")))
    )
    assert partitions_per_key["hot"] > 3 and partitions_per_key[None] > 1


@pytest.mark.parametrize("left_rows, right_rows", [(500, 500), (500, 3), (3, 500)])
def test_many_to_many_join_matches_native_join_and_limits_skew(
    cramped, left_rows, right_rows
):
    left_df = skewed_df(cramped).filter(F.col("id") < left_rows).select("key", "id")
    right_df = (
        skewed_df(cramped)
        .filter(F.col("id") < right_rows)
        .selectExpr("key", "id AS other")
    )
    joined_df = ManyToManyJoin(left_df, right_df, ["key"]).join(left_df, right_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        size for _, size in records(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_connected_components_of_long_shuffled_chains(cramped):
    rng = random.Random(2)
    nodes = rng.sample(range(-1000, 1000), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [
        (nodes.index(a), a, b) for chain in chains for a, b in itertools.pairwise(chain)
    ]
    components_df = connected_components(
        make_df(cramped, edges, "place int, a long, b long")
    )
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def fuzzy_matches_by_brute_force(pairs):
    return [
        (a, b, distance)
        for a, b in pairs
        if (distance := brute_force.edit_distance(a, b)) <= 2
    ]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng, alphabet = random.Random(3), "a\x00é𠮷"

    def misspell(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    words = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), 31, 32, 33, 47, 90]
    }
    typos = {misspell(text) for text in sorted(words) for _ in range(25)}
    actual_df = find_fuzzy_matches(
        *(make_df(spark, zip(texts), "text string") for texts in (typos, words))
    )
    assert_same_rows(
        actual_df,
        fuzzy_matches_by_brute_force(
            (a, b) for a in typos for b in words if abs(len(a) - len(b)) <= 2
        ),
    )


def test_fuzzy_matching_finds_all_short_pairs_in_isolation(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("ab", repeat=length)
    ]
    # Unique padding isolates each pair from all others, so its only branch points come from its own two strings.
    paddings = (chr(0x4E00 + i) * 3 for i in itertools.count())
    pairs = [
        (pad + a + pad, pad + b + pad)
        for (a, b), pad in zip(itertools.product(words, words), paddings)
    ]
    actual_df = find_fuzzy_matches(
        *(make_df(spark, zip(texts), "text string") for texts in zip(*pairs))
    )
    assert_same_rows(actual_df, fuzzy_matches_by_brute_force(pairs))


@parametrize_queries(reports.suggest_aliases)
def test_suggested_aliases_minimise_edit_distance(result, tables):
    unresolved_sql = f"SELECT DISTINCT country FROM ({COUNTRY_CODES}) WHERE iso_a3 IS NULL AND country IS NOT NULL"
    registry = records(run_sql(tables, "FROM country_registry"))
    expected = []
    for (country,) in records(run_sql(tables, unresolved_sql)):
        distance, code, name = min(
            (brute_force.edit_distance(country.lower(), candidate.lower()), code, name)
            for code, name, common_name in registry
            for candidate in (name, common_name)
            if candidate is not None
        )
        expected += [(country, code, name, distance)] * (distance <= 2)
    assert expected
    assert_same_rows(result, expected)
