"""Verify the column names, order and types that users of the built-in queries rely on."""

from pyspark.sql.pandas.types import from_arrow_schema

from cohortree.queries.catalogue import discover_queries
from tests.support import parametrize_queries

EXPECTED_SCHEMAS = {
    "approx_cluster_by_period": "row_id bigint, year int, label int",
    "approx_feature_quantiles": "year int, feature string, pct int, n_values bigint, estimate double",
    "approx_reporting_countries": (
        "indicator_name string, month_start date, countries_in_month bigint, countries_to_date bigint"
    ),
    "approx_silhouette": "year int, n_points bigint, n_clusters int, silhouette double",
    "auto_cut": "year int, label int, root_node bigint, n_points bigint, sse double, cluster_count int",
    "best_merge": "year int, scope string, left_row_id bigint, right_row_id bigint, cost double",
    "build_dendrogram": "year int, node bigint, left_id bigint, right_id bigint, n_points bigint, cost double",
    "cluster_by_continent": "row_id bigint, year int, continent string, label int",
    "cluster_by_increase": "row_id bigint, country string, year int, label int",
    "cluster_by_period": "row_id bigint, country string, year int, co2 double, gdp double, label int",
    "cluster_by_period_truncated": "row_id bigint, country string, year int, label int, lost boolean",
    "cluster_count": (
        "year int, cluster_count int, labels_used int, top_row_id bigint, top_country string, caption string"
    ),
    "cluster_country_eras": "row_id bigint, country string, year int, label int",
    "cluster_exemplars": "year int, label int, member_rank int, row_id bigint, country string, co2 double, gdp double",
    "cluster_lineage": "year int, label int, n_countries bigint, previous_label int, origin_year int, origin_label int",
    "cluster_panel_files": "country string, year int, co2 double, gdp double, label int",
    "cluster_pooled_years": "row_id bigint, country string, year int, label int",
    "cluster_population": (
        "year int, label int, continent string, n_shapes bigint, population double, population_share double"
    ),
    "cluster_profiles": (
        "year int, label int, n_points bigint, year_share double, co2_mean double, gdp_mean double, sse double"
    ),
    "cluster_silhouette": "year int, label int, n_points bigint, silhouette double, n_negative bigint",
    "cluster_stability": "year int, n_countries bigint, rand_index double, adjusted_rand double",
    "cluster_standardised": "row_id bigint, country string, year int, label int",
    "cluster_transitions": "year int, from_label int, to_label int, n_countries bigint",
    "cluster_with_groups": "row_index bigint, country string, year int, co2 double, gdp double, label int",
    "cluster_with_growth": "row_id bigint, country string, year int, label int",
    "co2_gdp_correlation": "year int, n_points bigint, pearson double, spearman double",
    "cophenetic_correlation": "year int, n_points bigint, correlation double",
    "country_trends": "country string, n_years int, co2_growth double, gdp_growth double, decoupled boolean",
    "cut_by_cost": "row_id bigint, year int, cluster_id bigint, cluster_size bigint",
    "cut_fixed_count": "row_id bigint, year int, cluster_3 bigint, cluster_5 bigint, cluster_10 bigint",
    "dendrogram_leaf_order": "row_id bigint, year int, leaf_position bigint, leaf_depth int",
    "duplicate_keys": (
        "country string, year int, n_rows bigint, n_versions bigint, first_row_id bigint, last_row_id bigint"
    ),
    "elbow_curve": "year int, k int, within_sse double, unexplained_share double, largest_cluster bigint",
    "expand_leaves": "year int, node bigint, row_id bigint, steps_down int",
    "filter_known_codes": "line_id bigint, country_name string, code string, iso_a3 string, matched_by string",
    "fit_emission_curve": (
        "year int, n_points bigint, intercept double, slope double, curvature double, r_squared double"
    ),
    "forward_fill": (
        "line_id bigint, year int, country string, co2 double, donor_country string, donor_year int, borrowed boolean"
    ),
    "impute_missing_co2": "row_id bigint, country string, year int, role string, co2_estimate double",
    "indicator_coverage": (
        "country string, side string, co2_lines bigint, gdp_lines bigint, co2_years int, gdp_years int, "
        "shared_years int"
    ),
    "indicators_to_map": (
        "row_index bigint, shape_id bigint, year int, country string, iso_a3 string, label int, colour string, "
        "caption string"
    ),
    "interpolate_gaps": "country string, year int, co2 double, gdp double, interpolated boolean",
    "join_coverage": "year int, side string, shape_id bigint, row_id bigint, iso_a3 string",
    "lifelong_peers": "country string, n_years int, peer_group string, group_size bigint",
    "map_layer": (
        "row_id bigint, shape_id bigint, year int, country string, iso_a3 string, label int, colour string, "
        "caption string"
    ),
    "nearest_peers": "row_id bigint, peer_rank int, year int, peer_row_id bigint, squared_distance double",
    "null_profile": "table_name string, column_name string, n_cells bigint, n_missing bigint",
    "overwrite_results": "row_id bigint, country string, year int, co2 double, gdp double, label int",
    "pair_merge_cost": (
        "year int, left_label int, right_label int, n_points bigint, cost double, increase double, is_next boolean"
    ),
    "panel_variant_diff": (
        "country string, year int, difference string, rows_countries bigint, rows_groups bigint, "
        "gdp_countries double, gdp_groups double"
    ),
    "period_row_counts": "year int, n_rows bigint, n_countries bigint, n_points bigint, n_distinct_points bigint",
    "predict_cluster_labels": "row_id bigint, year int, role string, predicted_label int",
    "preparation_funnel": (
        "indicator_name string, year int, n_nameless bigint, n_unknown_code bigint, n_zero bigint, n_observed bigint, "
        "n_filled_own bigint, n_filled_other bigint, n_unfilled bigint"
    ),
    "prepare_panel": "row_index bigint, country string, year int, co2 double, gdp double",
    "prepare_panel_from_files": "row_index bigint, country string, year int, co2 double, gdp double",
    "prepare_panel_own_fill": "row_index bigint, country string, year int, co2 double, gdp double",
    "prepare_panel_with_groups": "row_index bigint, country string, year int, co2 double, gdp double",
    "preview_rows": "row_no int, country string, year int, gdp double",
    "proximity_groups": "row_id bigint, year int, group_id bigint, group_size bigint",
    "read_panel_csv": "line_id bigint, row_index bigint, country string, year int, co2 double, gdp double",
    "read_wide_csv": "line_id bigint, year int, indicator_name string, country string, code string, amount double",
    "recluster_revised_years": "country string, year int, co2 double, gdp double, label int, run_no int",
    "refine_clusters": "row_id bigint, year int, saved_label int, label int",
    "resolve_entity_code": "row_id bigint, country string, iso_a3 string, matched_by string",
    "revision_history": (
        "country string, indicator_name string, year int, version_no int, amount double, n_updates bigint, "
        "valid_from timestamp, valid_to timestamp"
    ),
    "scatter_density": (
        "year int, co2_cell bigint, gdp_cell bigint, n_points bigint, year_share double, co2_mean double, "
        "gdp_mean double"
    ),
    "scatter_sample": (
        "year int, label int, sample_no int, row_id bigint, country string, co2 double, gdp double, weight double"
    ),
    "scatter_series": (
        "row_id bigint, year int, series string, draw_order bigint, x double, y double, hover string, colour string"
    ),
    "soft_cluster_membership": "row_id bigint, year int, best_label int, membership double",
    "squared_distance": (
        "row_id bigint, year int, label int, squared_distance double, nearest_label int, misplaced boolean"
    ),
    "stream_assign_clusters": "row_id bigint, year int, model_year int, label int, squared_distance double",
    "stream_cluster_by_period": "row_id bigint, country string, year int, label int",
    "stream_feed_quality": (
        "published_day date, indicator_name string, n_updates bigint, n_withdrawn bigint, n_missing bigint, "
        "n_zero bigint, n_late bigint"
    ),
    "stream_forward_fill": "country string, indicator_name string, year int, amount double, donor_year int",
    "stream_join_indicators": "country string, year int, co2 double, gdp double, as_of timestamp",
    "stream_latest_figures": (
        "country string, indicator_name string, year int, amount double, update_id bigint, published_at timestamp, "
        "footnote string"
    ),
    "stream_panel_ingest": "line_id bigint, row_index bigint, country string, year int, co2 double, gdp double",
    "suggest_aliases": "country string, iso_a3 string, registry_name string, edits int",
    "tier_spells": "country string, first_year int, last_year int, tier string, n_years int",
    "trajectory_clusters": "country string, n_rows bigint, label int",
    "unpivot_periods": "indicator_name string, line_id bigint, year int, country string, amount double",
    "unresolved_entities": "country string, n_rows bigint, first_year int, last_year int",
    "upsert_indicator_updates": "country string, year int, co2 double, gdp double, status string",
    "validate_panel": "row_id bigint, country string, year int, reason string",
    "variance_explained": (
        "year int, n_points bigint, n_clusters int, total_sse double, within_sse double, between_sse double, "
        "explained_share double, variance_ratio double"
    ),
    "verify_saved_labels": "year int, saved_label int, new_label int, n_points bigint",
    "write_panel_csv": "row_index bigint, country string, year int, co2 double, gdp double",
    "year_outliers": (
        "year int, outlier_rank int, row_id bigint, country string, squared_distance double, sse_share double"
    ),
}


@parametrize_queries(*[discover_queries()[name] for name in EXPECTED_SCHEMAS])
def test_output_matches_expected_schema(result, query):
    actual_fields = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema)
    ]
    assert ", ".join(actual_fields) == EXPECTED_SCHEMAS[query.__name__]
