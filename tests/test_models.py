"""Tests that validate fitted models and estimates against exact computations and held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortree import panel as panels
from cohortree.functions.numbers import hashed_uniform
from cohortree.models import centroids
from cohortree.operators.cluster_metrics import sample_clusters
from cohortree.panel import filter_labelled_points
from cohortree.plans import learning
from cohortree.queries import clusters, models, quality, reports, updates
from cohortree.queries.common_sql import CLUSTERED_POINTS, LABELLED_POINTS, POINTS
from cohortree.sources.tables import PANEL, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    make_df,
    records,
    run_sql,
)

XY = ["co2", "gdp"]


def load_grouped_by_year(folder, source):
    return run_sql(folder, f"FROM {source} ORDER BY row_id").to_pandas().groupby("year")


@parametrize_queries(models.refine_clusters)
def test_refined_clusters(result, tables):
    expected = []
    for _, rows in load_grouped_by_year(tables, LABELLED_POINTS):
        labels = rows.label.to_numpy()
        for _ in range(10):
            means = (
                rows[XY]
                .groupby(labels)
                .agg(lambda values: values.iloc[0] + (values - values.iloc[0]).mean())
            )
            labels = means.index[
                brute_force.squared_distances(
                    rows[XY].to_numpy(), means.to_numpy()
                ).argmin(axis=1)
            ]
        expected += records(rows[["row_id", "year", "label"]].assign(refined=labels))
    assert_same_rows(result, expected)


@parametrize_queries(models.soft_cluster_membership)
def test_mixture_memberships(result, tables):
    expected = []
    for _, rows in load_grouped_by_year(tables, LABELLED_POINTS):
        labels = np.unique(rows.label)
        points = (rows[XY] - rows[XY].iloc[0]).to_numpy()
        probs = (rows.label.to_numpy()[:, None] == labels).astype(float)
        for _ in range(5):
            weights = probs.sum(axis=0)
            squared_diffs = (points[:, None] - probs.T @ points / weights[:, None]) ** 2
            variances = (probs[:, :, None] * squared_diffs).sum(axis=0) / weights[
                :, None
            ] + 0.001
            log_scores = (
                np.log(weights)
                - (np.log(variances) + squared_diffs / variances).sum(axis=2) / 2
            )
            probs = np.exp(
                log_scores - np.logaddexp.reduce(log_scores, axis=1)[:, None]
            )
        expected += records(
            rows[["row_id", "year"]].assign(
                best=labels[probs.argmax(axis=1)], top=probs.max(axis=1)
            )
        )
    assert_same_rows(result, expected, 1e-7)


@parametrize_queries(models.fit_emission_curve)
def test_emission_curves(result, tables):
    expected = []
    for year, rows in load_grouped_by_year(
        tables, f"{POINTS} WHERE co2 > 0 AND gdp > 0"
    ):
        if rows.gdp.nunique() >= 3:
            x, y = np.log(rows.gdp), np.log(rows.co2)
            coefficients = np.polyfit(x, y, 2)
            r_squared = (
                1
                - ((y - np.polyval(coefficients, x)) ** 2).sum()
                / ((y - y.mean()) ** 2).sum()
            )
            expected.append((int(year), len(rows), *coefficients[::-1], r_squared))
    assert_same_rows(result, expected, 1e-7)


def check_approximate_clusters(rows):
    points = rows[XY].to_numpy()
    groups = rows.groupby("label")[XY]
    num_clusters = min(5, len(rows.drop_duplicates(XY)))
    tree = brute_force.build_merge_tree(points)
    assert list(groups.mean().sort_values(XY).index) == list(range(num_clusters))
    assert rows.groupby(XY).label.nunique().max() == 1
    total_sse = sum(brute_force.sse(group.to_numpy()) for _, group in groups)
    assert (
        total_sse
        <= 1.15 * sum(tree.sse[node] for node in tree.cut_into(num_clusters)) + 1e-20
    )


@parametrize_queries(models.approx_cluster_by_period)
def test_approximate_cluster_sse_is_close_to_exact_tree(result, tables):
    labels = result.to_pandas()
    assert len(labels) == len(run_sql(tables, f"FROM {CLUSTERED_POINTS}"))
    for _, rows in load_grouped_by_year(tables, CLUSTERED_POINTS):
        check_approximate_clusters(rows.merge(labels))


def test_approximate_clusters_of_shifted_points(spark, sample_tables):
    df = panels.points(read_table(spark, sample_tables, "panel_points")).withColumns(
        {c: F.col(c) + 100 for c in XY}
    )
    for _, year_rows in (
        centroids.approximate_clusters(df, ["year"], XY, 5).toPandas().groupby("year")
    ):
        check_approximate_clusters(year_rows)


def test_approximate_clusters_when_grid_is_too_coarse(spark):
    distant = np.random.default_rng(0).normal(1e6, 1, (80, 2))
    by_year = {
        1: distant,
        2: distant[[0, 1, 1, 2, 0, 0, 0]],
        3: np.vstack([distant, np.eye(2)]),
        4: np.ones((9, 2)),
    }
    points = [
        (year, *point) for year, values in by_year.items() for point in values.tolist()
    ]
    df = centroids.approximate_clusters(
        make_df(spark, points, "year int, co2 double, gdp double"), ["year"], XY, 5
    )
    for year, rows in df.toPandas().groupby("year"):
        assert len(rows) == len(by_year[year])
        check_approximate_clusters(rows)


@pytest.mark.parametrize("folder", ["awkward_tables", "sample_tables", "large_tables"])
def test_approximate_silhouette(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = [
        (
            int(year),
            len(rows),
            rows.label.nunique(),
            brute_force.silhouette(rows[XY].to_numpy(), rows.label.to_numpy()),
        )
        for year, rows in load_grouped_by_year(folder, LABELLED_POINTS)
        if rows.label.nunique() > 1
    ]
    assert_same_rows(clusters.approx_silhouette(spark, folder), expected, 0.01)


@parametrize_queries(quality.approx_feature_quantiles)
def test_approximate_percentiles(result, tables):
    panel = (
        run_sql(tables, "FROM panel_points WHERE year IS NOT NULL")
        .to_pandas()
        .melt("year", XY)
    )
    groups = panel[np.isfinite(panel.value)].groupby(["year", "variable"]).value
    actual = records(result)
    assert sorted(row[:3] for row in actual) == [
        (*key, pct) for key in groups.groups for pct in (1, 25, 50, 75, 99)
    ]
    for year, feature, pct, count, estimate in actual:
        values = groups.get_group((year, feature)).to_numpy()
        assert count == len(values) and estimate in values
        assert (
            (values < estimate).mean() - 0.002
            <= pct / 100
            <= (values <= estimate).mean() + 0.002
        )


@parametrize_queries(updates.approx_reporting_countries)
def test_approximate_country_counts(result, tables):
    exact_sql = """
        WITH sent AS (
            SELECT DISTINCT indicator_name, country,
                   date_trunc('month', make_timestamp(epoch_us(published_at))) AS month
            FROM indicator_updates WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_name IN ('co2', 'gdp'))
        SELECT indicator_name, month::DATE, count(*)::DOUBLE,
               (SELECT count(DISTINCT country)::DOUBLE FROM sent s
                WHERE s.indicator_name = sent.indicator_name AND s.month <= sent.month)
        FROM sent GROUP BY indicator_name, month"""
    actual = [(*row[:2], *map(float, row[2:])) for row in records(result)]
    assert_same_rows(actual, run_sql(tables, exact_sql), 0.03)


def test_sample_is_uniform_weighted_and_deterministic(spark, large_tables):
    sample = (
        reports.scatter_sample(spark, large_tables).toPandas().sort_values("row_id")
    )
    sample_by_cluster = sample.groupby(["year", "label"])
    for cluster, rows in (
        run_sql(large_tables, f"FROM {LABELLED_POINTS}")
        .to_pandas()
        .groupby(["year", "label"])
    ):
        sampled = sample_by_cluster.get_group(cluster)
        assert list(sampled.sample_no) == list(range(1, min(len(rows), 200) + 1))
        assert len(sampled.merge(rows)) == len(
            sampled
        ) and sampled.weight.sum() == pytest.approx(len(rows))
        for col in (*XY, "row_id"):
            assert (
                abs(
                    (sampled[col] <= rows[col].median()).mean()
                    - (rows[col] <= rows[col].median()).mean()
                )
                < 0.2
            )
    repartitioned_df = filter_labelled_points(
        read_table(spark, large_tables, "saved_results")
    ).repartition(5, "gdp")
    assert_same_rows(
        sample_clusters(repartitioned_df, 200).select("row_id"), sample[["row_id"]]
    )


def test_predicted_labels_on_held_out_rows(spark, sample_tables, tmp_path):
    saved_df = read_table(spark, sample_tables, "saved_results")
    predictions = learning.run_label_prediction(saved_df, str(tmp_path)).toPandas()
    holdout = predictions[predictions.role == "test"]
    accuracy = (holdout.label == holdout.predicted_label).mean()
    assert accuracy > 0.9
    report_df = spark.read.csv(
        f"{tmp_path}/accuracy", "n long, share double", header=True
    )
    assert_same_rows(report_df, [(len(holdout), accuracy)])

    perturbed_df = saved_df.withColumn(
        "label", F.expr("if(row_id % 5 = 0, label + 1, label)")
    )
    rerun_df = learning.run_label_prediction(perturbed_df, str(tmp_path))
    assert_same_rows(
        rerun_df.select("row_id", "predicted_label"),
        predictions[["row_id", "predicted_label"]],
    )


@pytest.mark.parametrize("change", ["* 1e6", "+ 100", "* 1e-9"])
def test_label_prediction_is_robust_to_feature_scale_and_offset(
    spark, sample_tables, tmp_path, change
):
    saved_df = read_table(spark, sample_tables, "saved_results").withColumns(
        {c: F.expr(f"{c} {change}") for c in XY}
    )
    holdout = (
        learning.run_label_prediction(saved_df, str(tmp_path))
        .where("role = 'test'")
        .toPandas()
    )
    assert (holdout.label == holdout.predicted_label).mean() > 0.9


@parametrize_queries(models.predict_cluster_labels)
def test_predictions_use_training_labels_from_same_year(result, tables):
    predictions = result.to_pandas()
    valid_rows_sql = (
        "FROM saved_results WHERE year IS NOT NULL AND isfinite(co2) AND isfinite(gdp)"
    )
    rows = (
        run_sql(tables, valid_rows_sql)
        .to_pandas()
        .merge(predictions, how="outer", validate="1:1")
    )
    assert (
        rows.role
        == np.select(
            [rows.label.isna(), rows.row_id % 5 == 0], ["unlabelled", "test"], "train"
        )
    ).all()
    for _, group in rows.groupby("year"):
        train_labels = group.label[group.role == "train"]
        assert (
            group.predicted_label.isin(train_labels)
            if len(train_labels)
            else group.predicted_label.isna()
        ).all()


def test_imputed_co2_on_held_out_rows(spark, sample_tables, tmp_path):
    panel_df = read_table(spark, sample_tables, "panel_points")
    estimates = learning.run_co2_imputation(panel_df, str(tmp_path)).toPandas()
    holdout = estimates[estimates.role == "test"]
    error = (holdout.co2_estimate / holdout.co2 - 1).abs().median()
    assert error < 0.05
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/error", "n long, e double", header=True),
        [(len(holdout), error)],
        1e-3,
    )

    perturbed_df = panel_df.withColumn(
        "co2", F.expr("if(row_id % 10 = 0, co2 * 3, co2)")
    )
    rerun_df = learning.run_co2_imputation(perturbed_df, str(tmp_path))
    assert_same_rows(
        rerun_df.select("row_id", "co2_estimate"), estimates[["row_id", "co2_estimate"]]
    )


@parametrize_queries(models.impute_missing_co2)
def test_missing_co2_is_imputed_with_positive_estimates(result, tables):
    estimates = result.to_pandas()
    expected_sql = """
        SELECT row_id, if(co2 IS NULL OR isnan(co2), 'missing', 'test') AS role FROM panel_points
        WHERE country IS NOT NULL AND year IS NOT NULL AND isfinite(gdp) AND gdp > 0
          AND (role = 'missing' OR isfinite(co2) AND co2 > 0 AND row_id % 10 = 0)"""
    assert_same_rows(estimates[["row_id", "role"]], run_sql(tables, expected_sql))
    assert (np.isfinite(estimates.co2_estimate) & (estimates.co2_estimate > 0)).all()


def test_imputation_with_little_or_no_training_data(spark, tmp_path):
    missing_row = (1, "New", 2000, None, 2.0)
    for rows, expected in (
        ([missing_row], None),
        ([missing_row, (2, "Old", 1990, 3.0, 1.0)], 3.0),
    ):
        imputed_df = learning.run_co2_imputation(
            make_df(spark, rows, PANEL), str(tmp_path)
        )
        assert_same_rows(imputed_df.select("co2_estimate"), [(expected,)])


def test_trajectory_clusters(spark, tables, tmp_path):
    source_sql = (
        f"FROM {POINTS} WHERE year BETWEEN 1970 AND 2019 AND co2 > 0 AND gdp > 0"
    )
    rows = run_sql(tables, source_sql).to_pandas()
    trajectories = (
        np.log(rows[XY])
        .groupby([rows.country, rows.year // 10])
        .mean()
        .unstack()
        .dropna()
    )
    actual = learning.run_trajectory_clustering(
        read_table(spark, tables, "panel_points"), str(tmp_path)
    ).toPandas()
    actual = actual.set_index("country").sort_index()
    assert (
        actual.n_rows.to_dict()
        == rows.country.value_counts()[trajectories.index].to_dict()
    )
    assert list(actual.label.drop_duplicates()) == list(range(6))
    means = trajectories.groupby(actual.label).mean()
    nearest_labels = brute_force.squared_distances(
        trajectories.to_numpy(), means.to_numpy()
    ).argmin(axis=1)
    assert (nearest_labels == actual.label).mean() >= 0.98
    saved_means_df = spark.read.parquet(f"{tmp_path}/mean_paths").drop(
        "n_points", "sse"
    )
    assert_same_rows(
        saved_means_df,
        [
            (label, *centroid)
            for label, centroid in enumerate(means.to_numpy().tolist())
        ],
    )


def test_k_means_is_independent_of_partitioning(spark):
    features = [f"x{axis}" for axis in range(4)]
    df = spark.range(20_000).select(
        "id", *[hashed_uniform("id", F.lit(name)).alias(name) for name in features]
    )
    assert_same_rows(
        *(
            centroids.k_means(df.repartition(n), features, 6).select("id", "label")
            for n in (2, 5)
        )
    )


def test_k_means_recovers_from_too_few_seeds(spark, monkeypatch):
    monkeypatch.setattr(centroids, "_SEEDING_PASSES", 0)
    df = make_df(spark, [(float(x),) for x in (0, 0, 1, 50, 51, 99)], "x double")
    ranges_df = (
        centroids.k_means(df, ["x"], 3)
        .groupBy("label")
        .agg(F.min("x"), F.max("x"))
        .drop("label")
    )
    assert_same_rows(ranges_df, [(0.0, 1.0), (50.0, 51.0), (99.0, 99.0)])
    assert (
        centroids.k_means(df.where("x < 2"), ["x"], 3)
        .select("label")
        .distinct()
        .count()
        == 2
    )
