"""Check the clustering queries against brute-force merge trees."""

from functools import cache

import numpy as np

from cohortree.functions.display import PALETTE
from cohortree.queries import clustering, reports, updates
from cohortree.queries.common_sql import (
    CLUSTERED_POINTS,
    FINITE,
    LABELLED_POINTS,
    POINTS,
    latest_rows_sql,
)
from cohortree.queries.files_sql import TYPED_PANEL_LINES
from cohortree.queries.preparation_sql import COUNTRY_PANEL, GROUP_PANEL
from cohortree.queries.reports_sql import COUNTRY_CODES, MAP_LAYER
from cohortree.queries.updates_sql import REVISED_PANEL
from tests import brute_force
from tests.support import assert_same_rows, parametrize_queries, records, run_sql

YEARLY_POINTS = f"FROM {CLUSTERED_POINTS} ORDER BY row_id"
CLUSTERING_FILTER = f"year BETWEEN 1965 AND 2018 AND {FINITE}"


@cache
def trees(
    folder, statement=YEARLY_POINTS, by=("year",), features=("co2", "gdp"), union=True
):
    """Return a (rows, merge tree) pair for each group, preserving the SQL statement's row order."""
    groups = {}
    for row in run_sql(folder, statement).to_pylist():
        groups.setdefault(tuple(row[name] for name in by), []).append(row)
    return [
        (
            rows,
            brute_force.build_merge_tree(
                np.array([[row[name] for name in features] for row in rows]), union
            ),
        )
        for rows in groups.values()
    ]


def label_rows(groups, truncate=False):
    return [
        {**row, "label": label}
        for rows, tree in groups
        for row, label in zip(rows, tree.labels(truncate))
    ]


def assert_has_rows(actual, expected):
    assert_same_rows(
        actual, [tuple(row[name] for name in actual.column_names) for row in expected]
    )


@parametrize_queries(
    clustering.cluster_by_period,
    clustering.assign_labels,
    updates.stream_cluster_by_period,
)
def test_yearly_labels(result, tables):
    assert_has_rows(result, label_rows(trees(tables)))


@parametrize_queries(clustering.attach_labels)
def test_labels_joined_to_all_rows(result, tables):
    labels = {row["row_id"]: row["label"] for row in label_rows(trees(tables))}
    rows = records(
        run_sql(tables, "FROM panel_points WHERE year BETWEEN 1965 AND 2018")
    )
    assert_same_rows(result, [(*row, labels.get(row[0])) for row in rows])


@parametrize_queries(clustering.cluster_by_period_truncated)
def test_truncated_cut_leaves_rows_after_outlier_unlabelled(result, tables):
    expected = [
        {**row, "lost": row["label"] is None}
        for row in label_rows(trees(tables), truncate=True)
    ]
    assert any(row["lost"] for row in expected)
    assert_has_rows(result, expected)


@parametrize_queries(clustering.cluster_by_increase)
def test_sse_increase_linkage(result, tables):
    assert_has_rows(result, label_rows(trees(tables, union=False)))


@parametrize_queries(clustering.cluster_standardised)
def test_standardised_features(result, tables):
    scaled_columns = ", ".join(
        f"coalesce({name} / nullif(stddev_pop({name}) OVER (PARTITION BY year), 0), 0) AS {name}"
        for name in ("co2", "gdp")
    )
    statement = f"SELECT * REPLACE ({scaled_columns}) {YEARLY_POINTS}"
    assert_has_rows(result, label_rows(trees(tables, statement)))


@parametrize_queries(clustering.cluster_with_growth)
def test_level_and_growth_features(result, tables):
    statement = f"""
        WITH series AS {latest_rows_sql(f"FROM {POINTS}")}
        SELECT p.*, p.co2 - q.co2 AS dx, p.gdp - q.gdp AS dy
        FROM series p JOIN series q ON q.country = p.country AND q.year = p.year - 5
        WHERE p.year BETWEEN 1965 AND 2018 ORDER BY p.row_id"""
    expected = label_rows(trees(tables, statement, features=("co2", "gdp", "dx", "dy")))
    assert_has_rows(result, expected)


@parametrize_queries(clustering.cluster_by_continent)
def test_clustering_by_continent(result, tables):
    statement = f"""
        SELECT *, coalesce((SELECT first(continent ORDER BY shape_id) FROM world_shapes s WHERE s.iso_a3 = c.iso_a3),
                           'unknown') AS continent
        FROM {CLUSTERED_POINTS} JOIN (SELECT row_id, iso_a3 FROM ({COUNTRY_CODES})) c USING (row_id) ORDER BY row_id"""
    expected = label_rows(trees(tables, statement, by=("year", "continent")))
    assert_has_rows(result, expected)


@parametrize_queries(clustering.cluster_country_eras)
def test_clustering_years_per_country(result, tables):
    statement = f"FROM {POINTS} WHERE country IS NOT NULL ORDER BY year, row_id"
    assert_has_rows(result, label_rows(trees(tables, statement, by=("country",))))


@parametrize_queries(clustering.cluster_panel_files)
def test_raw_lines_to_yearly_folders(result, tables):
    statement = f"FROM ({TYPED_PANEL_LINES}) WHERE {CLUSTERING_FILTER} ORDER BY country NULLS FIRST, co2, gdp"
    assert_has_rows(result, label_rows(trees(tables, statement)))


@parametrize_queries(clustering.cluster_with_groups)
def test_clustering_with_country_groups_end_to_end(result, tables):
    statement = f"FROM ({GROUP_PANEL}) WHERE year BETWEEN 1990 AND 2013 AND {FINITE} ORDER BY row_index"
    assert_has_rows(result, label_rows(trees(tables, statement)))


@parametrize_queries(reports.indicators_to_map)
def test_indicators_to_map(result, tables):
    points_sql = f"FROM ({COUNTRY_PANEL}) WHERE {CLUSTERING_FILTER} ORDER BY row_index"
    labels = {
        row["row_index"]: row["label"] for row in label_rows(trees(tables, points_sql))
    }
    counts = {
        rows[0]["year"]: len(tree.auto_cut())
        for rows, tree in trees(tables, points_sql)
    }
    unlabelled_sql = f"WITH saved_results AS (SELECT *, row_index AS row_id, 0 AS label {points_sql}) {MAP_LAYER}"
    expected = [
        (
            row,
            shape,
            year,
            *attrs,
            labels[row],
            PALETTE[labels[row] % 10],
            f"YEAR: {year} - CLUSTER: {counts[year]}",
        )
        for row, shape, year, *attrs, _, _, _ in records(
            run_sql(tables, unlabelled_sql)
        )
    ]
    assert_same_rows(result, expected)


@parametrize_queries(updates.recluster_revised_years)
def test_incremental_reclustering_matches_full_run(result, tables):
    statement = f"""
        SELECT *, if(year IN (SELECT year FROM indicator_updates WHERE published_at >= '2022-12-01 00:00:00+00'
                              AND country IS NOT NULL AND indicator_name IN ('co2', 'gdp')), 2, 1) AS run_no
        FROM ({REVISED_PANEL}) WHERE {CLUSTERING_FILTER} ORDER BY country"""
    assert_has_rows(result, label_rows(trees(tables, statement)))


@parametrize_queries(clustering.verify_saved_labels)
def test_counts_saved_and_recomputed_label_pairs(result, tables):
    statement = f"SELECT *, label AS saved FROM {LABELLED_POINTS} WHERE {CLUSTERING_FILTER} ORDER BY row_id"
    pairs = [
        (row["year"], row["saved"], row["label"])
        for row in label_rows(trees(tables, statement))
    ]
    assert_same_rows(result, [(*p, pairs.count(p)) for p in set(pairs)])


@parametrize_queries(clustering.cluster_pooled_years)
def test_pooled_years(result, tables):
    points = run_sql(tables, YEARLY_POINTS).to_pandas()
    values = points[["co2", "gdp"]].to_numpy()
    _, cell_ids = np.unique(
        np.floor(values / [0.5, 0.125]) + 0.0, axis=0, return_inverse=True
    )
    cells = [values[cell_ids == cell_id] for cell_id in range(cell_ids.max() + 1)]
    tree = brute_force.build_merge_tree(
        np.array([cell_points.mean(axis=0) for cell_points in cells]),
        sizes=[len(cell_points) for cell_points in cells],
        errors=[brute_force.sse(cell_points) for cell_points in cells],
    )
    nodes = sorted(
        tree.cut_into(10),
        key=lambda node: tuple(
            values[np.isin(cell_ids, tree.members[node])].mean(axis=0)
        ),
    )
    expected = points[["row_id", "country", "year"]].assign(
        label=np.array(tree.spread(nodes))[cell_ids]
    )
    assert_same_rows(result, expected)


@parametrize_queries(clustering.build_dendrogram)
def test_dendrogram_costs_match_sse_of_member_points(result, tables):
    expected = []
    for rows, tree in trees(tables):
        values = np.array([[row["co2"], row["gdp"]] for row in rows])
        for node in range(tree.n, len(tree.members)):
            members = values[tree.members[node]]
            expected.append(
                (
                    rows[0]["year"],
                    node,
                    *tree.children[node],
                    len(members),
                    brute_force.sse(members),
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(clustering.expand_leaves)
def test_expands_each_merge_to_its_leaves(result, tables):
    expected = []
    for rows, tree in trees(tables):
        depth = tree.depths()
        for node in range(tree.n, len(tree.members)):
            expected += [
                (rows[0]["year"], node, rows[p]["row_id"], depth[p] - depth[node])
                for p in tree.members[node]
            ]
    assert_same_rows(result, expected)


@parametrize_queries(clustering.dendrogram_leaf_order)
def test_leaf_order(result, tables):
    expected = [
        (row["row_id"], row["year"], tree.members[-1].index(point), depth)
        for rows, tree in trees(tables)
        for point, (row, depth) in enumerate(zip(rows, tree.depths()))
    ]
    assert_same_rows(result, expected)


@parametrize_queries(clustering.auto_cut)
def test_automatic_cut(result, tables):
    expected = [
        (
            rows[0]["year"],
            label,
            node,
            len(tree.members[node]),
            tree.sse[node],
            len(tree.auto_cut()),
        )
        for rows, tree in trees(tables)
        for label, node in enumerate(tree.auto_cut())
    ]
    assert_same_rows(result, expected)


def min_row_ids_by_cluster(rows, tree, nodes):
    return tree.spread(
        nodes, [rows[min(tree.members[node])]["row_id"] for node in nodes]
    )


@parametrize_queries(clustering.cut_fixed_count)
def test_cut_by_cluster_count(result, tables):
    expected = [
        (row["row_id"], row["year"], *cluster_ids)
        for rows, tree in trees(tables)
        for row, *cluster_ids in zip(
            rows,
            *(min_row_ids_by_cluster(rows, tree, tree.cut_into(k)) for k in (3, 5, 10)),
        )
    ]
    assert_same_rows(result, expected)


@parametrize_queries(clustering.cut_by_cost)
def test_cut_by_cost(result, tables):
    expected = []
    for rows, tree in trees(tables):
        nodes = tree.alive_after(sum(sse <= 25 for sse in tree.sse) - 1)
        sizes = tree.spread(nodes, [len(tree.members[node]) for node in nodes])
        labels = min_row_ids_by_cluster(rows, tree, nodes)
        expected += [
            (row["row_id"], row["year"], label, size)
            for row, label, size in zip(rows, labels, sizes)
        ]
    assert_same_rows(result, expected)


@parametrize_queries(clustering.elbow_curve)
def test_elbow_curve(result, tables):
    expected = []
    for rows, tree in trees(tables):
        for k in range(1, min(tree.n, 10) + 1):
            wcss = sum(tree.sse[node] for node in tree.cut_into(k))
            max_size = max(len(tree.members[node]) for node in tree.cut_into(k))
            expected.append(
                (
                    rows[0]["year"],
                    k,
                    wcss,
                    wcss / tree.sse[-1] if tree.sse[-1] else None,
                    max_size,
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(clustering.proximity_groups)
def test_proximity_groups(result, tables):
    expected = []
    for rows, _ in trees(tables):
        labels = brute_force.single_linkage_labels(
            np.array([[row["co2"], row["gdp"]] for row in rows]), 0.25
        ).tolist()
        expected += [
            (row["row_id"], row["year"], rows[i]["row_id"], labels.count(i))
            for row, i in zip(rows, labels)
        ]
    assert_same_rows(result, expected)


@parametrize_queries(clustering.cluster_confidence)
def test_confidence_preserves_labels_and_scores_every_point(result, tables):
    scores = result.to_pandas()
    assert_same_rows(
        scores[["row_id", "label"]],
        [(row["row_id"], row["label"]) for row in label_rows(trees(tables))],
    )
    assert scores.confidence.between(0, 1).all()
    assert (scores.n_resamples == 10).all()


@parametrize_queries(clustering.cophenetic_correlation)
def test_cophenetic_correlation(result, tables):
    expected = []
    for rows, tree in trees(tables):
        distances = brute_force.squared_distances(
            np.array([(row["co2"], row["gdp"]) for row in rows])
        )
        heights = np.zeros_like(distances)
        pairs = np.triu_indices(tree.n, 1)
        for members, sse in zip(tree.members[::-1], tree.sse[::-1]):
            heights[np.ix_(members, members)] = sse
        has_variance = tree.n > 2 and distances.any()
        correlation = (
            np.corrcoef(distances[pairs], heights[pairs])[0, 1]
            if has_variance
            else None
        )
        expected.append((rows[0]["year"], tree.n, correlation))
    assert_same_rows(result, expected, 1e-7)
