"""Per-year decision trees that predict a row's label, stored as a table of leaf bounding boxes.

Spark aggregates the training rows into label histograms over each year's quantile bins, so feature
scale and offset do not matter. The number of bins is bounded, so a year's tree can be fitted from
its histogram in a single task, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import all_of
from cohortree.operators.joins import join_lookup, join_summary
from cohortree.operators.skew import repartition_and_group

_BIN_BITS = 8
_MIN_LEAF_SIZE = 2
_MIN_GAIN = 0.001
"""Minimum impurity decrease per split, as a fraction of the year's row count. Keeps trees small and ignores noise."""

RULES_SCHEMA = "year int, low array<double>, high array<double>, predicted_label int"


def fit_label_rules(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a tree per year and return each leaf's bounds and predicted_label. Leaves cover the whole feature space."""
    histogram = (
        _bin_features(train_df, features).groupBy("year", *features, "label").count()
    )

    def fit_year(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = (
            pdf.set_index([*features, "label"])["count"]
            .unstack(fill_value=0)
            .sort_index()
        )
        leaves = _grow_tree(counts.index.to_frame().to_numpy(), counts.to_numpy(float))
        rules = [
            (pdf["year"].iloc[0], low, high, counts.columns[label_idx])
            for low, high, label_idx in leaves
        ]
        return pd.DataFrame(rules, columns=["year", "low", "high", "predicted_label"])

    return repartition_and_group(histogram, ["year"]).applyInPandas(
        fit_year, RULES_SCHEMA
    )


def apply_label_rules(
    df: DataFrame, rules: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add predicted_label, which is null for years that have no rules."""
    in_bounds = all_of(
        (F.col(name) >= F.col("low")[axis]) & (F.col(name) < F.col("high")[axis])
        for axis, name in enumerate(features)
    )
    matched = join_lookup(df, rules, ["year"], "left").where(
        F.col("low").isNull() | in_bounds
    )
    return matched.select(*df.columns, "predicted_label")


def _bin_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature with the lower edge of its bin. Edges are the midpoints between the year's quantiles."""
    probs = np.linspace(0, 1, 2**_BIN_BITS).tolist()
    quantiles = df.groupBy("year").agg(
        *[F.array_distinct(F.percentile_approx(c, probs)).alias(c) for c in features]
    )
    edges_sql = "transform(`{0}`, (value, at) -> nvl(get(`{0}`, at - 1) / 2 + value / 2, double('-inf'))) AS `{0}`"
    edges = quantiles.select(
        "year",
        F.struct(*[F.expr(edges_sql.format(name)) for name in features]).alias(
            "_edges"
        ),
    )
    df = join_summary(df, edges, ["year"])
    for name in features:
        bin_edges = F.col("_edges")[name]
        df = df.withColumn("_bin", F.lit(0))
        for bit in reversed(range(_BIN_BITS)):
            mid = F.col("_bin") + 2**bit
            df = df.withColumn(
                "_bin",
                F.when(F.col(name) >= F.get(bin_edges, mid), mid).otherwise(
                    F.col("_bin")
                ),
            )
        df = df.withColumn(name, F.get(bin_edges, "_bin"))
    return df


def _grow_tree(
    bins: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Grow a tree over `bins` and yield each leaf's lower bounds, upper bounds and majority label index."""
    min_gain = _MIN_GAIN * counts.sum()
    unbounded = np.full(bins.shape[1], np.inf)
    stack = [(bins, counts, -unbounded, unbounded)]
    while stack:
        bins, counts, low, high = stack.pop()
        gain, axis, threshold = max(
            _find_best_split(bins[:, axis], counts, axis) for axis in range(len(low))
        )
        if gain <= min_gain:
            yield low, high, counts.sum(axis=0).argmax()
            continue
        left_mask = bins[:, axis] < threshold
        axis_mask = np.arange(len(low)) == axis
        stack.append(
            (
                bins[left_mask],
                counts[left_mask],
                low,
                np.where(axis_mask, threshold, high),
            )
        )
        stack.append(
            (
                bins[~left_mask],
                counts[~left_mask],
                np.where(axis_mask, threshold, low),
                high,
            )
        )


def _find_best_split(
    values: np.ndarray, counts: np.ndarray, axis: int
) -> tuple[float, int, float]:
    """Return (gain, axis, threshold) for the split on this axis that most reduces Gini impurity."""

    def purity(label_counts: np.ndarray) -> np.ndarray:
        return (label_counts**2).sum(axis=-1) / label_counts.sum(axis=-1)

    order = np.argsort(values)
    values, totals = values[order], counts.sum(axis=0)
    left_counts = counts[order].cumsum(axis=0)[:-1]
    min_child_size = np.minimum(
        left_counts.sum(axis=1), (totals - left_counts).sum(axis=1)
    )
    candidates = np.flatnonzero(
        (np.diff(values) > 0) & (min_child_size >= _MIN_LEAF_SIZE)
    )
    if not len(candidates):
        return 0.0, axis, 0.0
    gains = (
        purity(left_counts[candidates])
        + purity(totals - left_counts[candidates])
        - purity(totals)
    )
    return gains.max(), axis, values[candidates[gains.argmax()] + 1]
