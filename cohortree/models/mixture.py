"""Diagonal-covariance Gaussian mixtures, fitted to all groups at once by expectation-maximisation (EM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.functions.arrays import transform_unrolled
from cohortree.functions.moments import mean, variance
from cohortree.functions.numbers import total
from cohortree.operators.cluster_metrics import collect_clusters_by_group
from cohortree.operators.joins import join_summary

VARIANCE_FLOOR = 0.001
"""Added to every variance, so that a component cannot collapse onto a single point."""


def soft_membership(
    df: DataFrame, by: Sequence[str], features: Sequence[str], n_iter: int
) -> DataFrame:
    """Add best_label and its `membership` probability after `n_iter` EM iterations, initialised from `label`.

    Each iteration is one scan and one aggregation. Memberships are recomputed from the components, not stored.
    """
    components = df.groupBy(*by, "label").agg(
        F.count("*").cast("double").alias("mass"),
        *[mean(name).alias(name) for name in features],
        *[
            (variance(name) + VARIANCE_FLOOR).alias(f"{name}_variance")
            for name in features
        ],
    )
    for _ in range(n_iter - 1):
        components = _refit(_score(df, components, by, features), by, features)
    best_label = F.expr(
        "clusters[int(array_position(scores, top_score)) - 1].label"
    ).alias("best_label")
    return _score(df, components, by, features).select(
        *df.columns, best_label, F.expr("1 / odds AS membership")
    )


def _score(
    df: DataFrame, components: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add log-density `scores` for the group's `clusters` (E-step). Membership is exp(score - top_score) / odds.

    Subtracting the top score keeps an extreme outlier's memberships from all underflowing to zero.
    """
    log_coefficient = (
        F.log("mass") - total(F.log(f"{name}_variance") for name in features) / 2
    )
    mixtures = collect_clusters_by_group(
        components.withColumn("height", log_coefficient), by
    )

    def log_density_sql(component: str) -> str:
        terms = (
            f"pow({name} - {component}.{name}, 2) / {component}.{name}_variance"
            for name in features
        )
        return f"{component}.height - ({' + '.join(terms)}) / 2"

    return (
        join_summary(df, mixtures, by)
        .withColumn("scores", transform_unrolled("clusters", log_density_sql))
        .withColumn("top_score", F.array_max("scores"))
        .withColumn(
            "odds",
            F.expr(
                "aggregate(scores, 0d, (sum, score) -> sum + exp(score - top_score))"
            ),
        )
    )


def _refit(scored: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Refit components weighted by membership (M-step). Moments are centred on the old means to avoid cancellation."""
    exploded = scored.select(
        *by,
        *features,
        "top_score",
        "odds",
        F.inline(F.arrays_zip("clusters", "scores")),
    )
    exploded = exploded.withColumn("share", F.expr("exp(scores - top_score) / odds"))

    def wmean(value: Column) -> Column:
        return F.try_divide(F.sum(F.col("share") * value), F.sum("share"))

    deviations = {name: F.col(name) - F.col("clusters")[name] for name in features}
    means = [
        (F.first(f"clusters.{name}") + wmean(d)).alias(name)
        for name, d in deviations.items()
    ]
    variances = [
        (
            F.greatest(wmean(d * d) - wmean(d) * wmean(d), F.lit(0.0)) + VARIANCE_FLOOR
        ).alias(f"{name}_variance")
        for name, d in deviations.items()
    ]
    by_component = exploded.groupBy(*by, F.col("clusters.label").alias("label"))
    return by_component.agg(F.sum("share").alias("mass"), *means, *variances).filter(
        "mass > 0"
    )
