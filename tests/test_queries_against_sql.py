"""Tests that every query with a SQL equivalent matches DuckDB on rows, column names and types."""

import pyarrow as pa

from cohortree.queries import (
    clustering,
    clustering_sql,
    clusters,
    clusters_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_rows, parametrize_queries, run_sql

SQL_BY_QUERY = {
    preparation.prepare_panel: preparation_sql.COUNTRY_PANEL,
    preparation.prepare_panel_with_groups: preparation_sql.GROUP_PANEL,
    preparation.prepare_panel_from_files: preparation_sql.PANEL_FROM_FILES,
    preparation.prepare_panel_own_fill: preparation_sql.WITHIN_COUNTRY_FILL_PANEL,
    preparation.preparation_funnel: preparation_sql.CELL_OUTCOMES,
    preparation.panel_variant_diff: preparation_sql.PANEL_DIFFERENCES,
    preparation.preview_rows: preparation_sql.FIRST_GDP_ROWS,
    preparation.unpivot_periods: preparation_sql.LONG_SERIES,
    preparation.drop_zero_values: preparation_sql.NON_ZERO_CELLS,
    preparation.rescale_measure: preparation_sql.RESCALED_GDP,
    preparation.forward_fill: preparation_sql.FILLED_CO2,
    preparation.join_indicators: preparation_sql.PAIRED_CELLS,
    preparation.interpolate_gaps: preparation_sql.INTERPOLATED_SERIES,
    preparation.filter_periods: preparation_sql.CLUSTERED_YEAR_ROWS,
    preparation.drop_incomplete_rows: preparation_sql.COMPLETE_ROWS,
    preparation.project_columns: preparation_sql.CLUSTERING_COLUMNS,
    preparation.sort_panel: preparation_sql.SORTED_PANEL,
    preparation.period_row_index: preparation_sql.NUMBERED_POINTS,
    preparation.global_row_index: preparation_sql.NUMBERED_PANEL,
    files.read_wide_csv: files_sql.WIDE_FILE_CELLS,
    files.read_panel_csv: files_sql.TYPED_PANEL_LINES,
    files.rename_columns: files_sql.NAMED_PANEL_FIELDS,
    files.cast_columns: files_sql.RAW_AND_PARSED_NUMBERS,
    files.write_panel_csv: files_sql.EXPORTED_PANEL,
    files.write_period_results: files_sql.PUBLISHED_RESULTS,
    files.overwrite_results: files_sql.REPUBLISHED_RESULTS,
    quality.null_profile: quality_sql.MISSING_CELLS,
    quality.indicator_coverage: quality_sql.INDICATOR_COVERAGE,
    quality.validate_panel: quality_sql.REJECTED_ROWS,
    quality.period_row_counts: quality_sql.YEAR_SIZES,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.scatter_density: quality_sql.GRID_DENSITY,
    quality.year_outliers: quality_sql.FARTHEST_POINTS,
    quality.co2_gdp_correlation: quality_sql.CORRELATIONS,
    quality.country_trends: quality_sql.GROWTH_RATES,
    clustering.best_merge: clustering_sql.CHEAPEST_PAIRS,
    clustering.nearest_peers: clustering_sql.NEAREST_PEERS,
    clusters.cluster_count: clusters_sql.CLUSTER_COUNTS,
    clusters.top_label_row: clusters_sql.TOP_LABEL_ROWS,
    clusters.cluster_members: clusters_sql.FIRST_CLUSTER_ROWS,
    clusters.cluster_sizes: clusters_sql.CLUSTER_SIZES,
    clusters.cluster_centroids: clusters_sql.CLUSTER_CENTROIDS,
    clusters.cluster_sse: clusters_sql.CLUSTER_ERRORS,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.candidate_pairs: clusters_sql.CLUSTER_PAIRS,
    clusters.pair_merge_cost: clusters_sql.MERGE_COSTS,
    clusters.squared_distance: clusters_sql.CENTROID_DISTANCES,
    clusters.cluster_exemplars: clusters_sql.EXEMPLARS,
    clusters.variance_explained: clusters_sql.VARIANCE_SPLIT,
    clusters.cluster_silhouette: clusters_sql.SQUARED_SILHOUETTES,
    clusters.cluster_transitions: clusters_sql.TRANSITIONS,
    clusters.cluster_stability: clusters_sql.RAND_INDICES,
    clusters.cluster_lineage: clusters_sql.LINEAGE,
    clusters.tier_spells: clusters_sql.TIER_SPELLS,
    clusters.lifelong_peers: clusters_sql.LIFELONG_PEERS,
    reports.map_layer: reports_sql.MAP_LAYER,
    reports.scatter_series: reports_sql.SCATTER_SERIES,
    reports.cluster_colour: reports_sql.ROW_COLOURS,
    reports.period_caption: reports_sql.CAPTIONS,
    reports.sort_by_label: reports_sql.ROWS_BY_LABEL,
    reports.filter_mappable_regions: reports_sql.MAPPABLE_REGIONS,
    reports.join_regions: reports_sql.ROWS_WITH_REGIONS,
    reports.join_coverage: reports_sql.MAP_COVERAGE,
    reports.cluster_population: reports_sql.COVERED_POPULATION,
    reports.filter_known_codes: reports_sql.CODE_MATCHES,
    reports.resolve_entity_code: reports_sql.COUNTRY_CODES,
    reports.unresolved_entities: reports_sql.UNRESOLVED_NAMES,
    updates.upsert_indicator_updates: updates_sql.REVISED_PANEL,
    updates.revision_history: updates_sql.VERSIONS,
    updates.figures_as_of: updates_sql.PAST_FIGURES,
    updates.stream_latest_figures: updates_sql.CURRENT_FIGURES,
    updates.stream_join_indicators: updates_sql.PAIRED_FIGURES,
    updates.stream_forward_fill: updates_sql.FILLED_FIGURES,
    updates.stream_feed_quality: updates_sql.DAILY_QUALITY,
    updates.stream_panel_ingest: updates_sql.INGESTED_LINES,
    updates.stream_assign_clusters: updates_sql.NEAREST_SAVED_CLUSTERS,
}

# These queries use a different code path when groups span slices or lookup tables cannot be broadcast.
SIZE_DEPENDENT = [
    preparation.prepare_panel,
    preparation.prepare_panel_own_fill,
    files.read_wide_csv,
    quality.co2_gdp_correlation,
    quality.validate_panel,
    clustering.nearest_peers,
    clusters.cluster_lineage,
    clusters.squared_distance,
    reports.join_coverage,
    reports.scatter_series,
    updates.revision_history,
]


def columns(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_reference_sql(result, tables, query):
    expected = run_sql(tables, SQL_BY_QUERY[query])
    assert columns(result) == columns(expected)
    assert len(expected) > 0
    assert_same_rows(result, expected)


@parametrize_queries(*SIZE_DEPENDENT)
def test_large_input_code_path_matches_reference_sql(cramped, awkward_tables, query):
    assert_same_rows(
        query(cramped, awkward_tables), run_sql(awkward_tables, SQL_BY_QUERY[query])
    )


@parametrize_queries(preparation.sort_panel, reports.sort_by_label)
def test_sort_order_matches_reference_sql(result, tables, query):
    assert (
        result["row_id"].to_pylist()
        == run_sql(tables, SQL_BY_QUERY[query])["row_id"].to_pylist()
    )
