"""Fuzzy matching of strings within edit distance 2, using an equi-join on deletion variants.

Two such strings become equal after deleting at most two characters from each. One edit is at the first
mismatch from the start, and the other at the first mismatch from the end. Deletions therefore only need
to be tried at branch positions, where a string diverges from another with the same prefix or suffix, as
in a trie. A string has few branch positions regardless of its length or how much text it shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.operators.joins import ManyToManyJoin, join_lookup
from cohortree.scratch import stage

MAX_EDIT_DISTANCE = 2


def find_fuzzy_matches(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return (typed, known, edits) for all pairs within Levenshtein distance 2, measured in code points.

    Each argument must be a single-column DataFrame of distinct strings.
    """
    texts_df = (
        query_df.select("*", F.lit(False))
        .union(reference_df.select("*", F.lit(True)))
        .toDF("text", "is_known")
    )
    variants_df = stage(_hash_deletion_variants(_with_branch_positions(texts_df)))
    probe_df = variants_df.filter("NOT is_known").selectExpr("variant", "text AS typed")
    index_df = variants_df.filter("is_known").selectExpr("variant", "text AS known")
    candidates_df = (
        ManyToManyJoin(probe_df, index_df, ["variant"])
        .join(probe_df, index_df)
        .select("typed", "known")
        .distinct()
    )
    return candidates_df.withColumn(
        "edits", F.levenshtein("typed", "known", MAX_EDIT_DISTANCE)
    ).filter("edits >= 0")


def _with_branch_positions(texts_df: DataFrame) -> DataFrame:
    """Add one-based branch positions as front_forks and back_forks. Positions just out of bounds mean no deletion."""
    texts_df = stage(texts_df.withColumn("text_id", F.monotonically_increasing_id()))
    bidirectional_df = texts_df.withColumn("forward", F.explode(F.lit([True, False])))
    bidirectional_df = bidirectional_df.withColumn(
        "reading", F.expr("if(forward, text, reverse(text))")
    )
    prefixes_df = bidirectional_df.withColumn(
        "read", F.expr("explode(sequence(0, length(text)))")
    ).selectExpr(
        "text_id",
        "forward",
        "read",
        "length(text) AS size",
        "xxhash64(forward, left(reading, read)) AS path",
        "ascii(substr(reading, read + 1, 1)) + int(read < length(text)) AS next",
    )
    branches_df = (
        prefixes_df.groupBy("path")
        .agg(F.expr("min(next) < max(next) OR min(read) = 0 AS forks"))
        .filter("forks")
    )
    return (
        join_lookup(prefixes_df, branches_df.select("path"), ["path"], "left_semi")
        .groupBy("text_id", "size")
        .agg(
            F.expr(
                "collect_list(if(forward, read + 1, NULL)) || array(0) AS front_forks"
            ),
            F.expr(
                "collect_list(if(forward, NULL, size - read)) || array(size + 1) AS back_forks"
            ),
        )
        .join(texts_df, "text_id")
    )


def _hash_deletion_variants(texts_df: DataFrame) -> DataFrame:
    """Hash each variant formed by deleting the characters at a prefix branch and at a later suffix branch.

    The second deletion may also directly follow the first, for strings that differ only by two adjacent characters.
    """
    first_deletions_df = texts_df.withColumn("first", F.explode("front_forks"))
    deletion_pairs_df = first_deletions_df.withColumn(
        "second", F.expr("explode(array_union(back_forks, array(first + 1)))")
    )
    variant_sql = "left(text, first - 1) || substr(text, first + 1, second - first - 1) || substr(text, second + 1)"
    return deletion_pairs_df.filter("first < second").selectExpr(
        "text", "is_known", f"xxhash64({variant_sql}) AS variant"
    )
