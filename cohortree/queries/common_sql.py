"""SQL fragments shared across queries."""

FINITE = "isfinite(co2) AND isfinite(gdp)"
POINTS = f"(SELECT * FROM panel_points WHERE year IS NOT NULL AND {FINITE})"
CLUSTERED_POINTS = f"(SELECT * FROM {POINTS} WHERE year BETWEEN 1965 AND 2018)"
LABELLED_ROWS = (
    "(SELECT * FROM saved_results WHERE year IS NOT NULL AND label IS NOT NULL)"
)
LABELLED_POINTS = f"(SELECT * FROM {LABELLED_ROWS} WHERE {FINITE})"

CENTROIDS = f"""(
    SELECT year, label, count(*) AS n_points,
           if(min(co2) = max(co2), min(co2), avg(co2)) AS co2_mean,
           if(min(gdp) = max(gdp), min(gdp), avg(gdp)) AS gdp_mean
    FROM {LABELLED_POINTS} GROUP BY year, label)"""
SQUARED_CENTROID_DISTANCE = (
    "((co2 - co2_mean) * (co2 - co2_mean) + (gdp - gdp_mean) * (gdp - gdp_mean))"
)


def latest_rows_sql(source_query: str) -> str:
    """Build a subquery that deduplicates by country and year, keeping the highest row_id."""
    return f"""(
    SELECT * FROM ({source_query}) WHERE country IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY row_id DESC) = 1)"""


def cells(wide_table: str) -> str:
    """Build a subquery that unpivots a wide table into (line_id, year, country, amount) rows."""
    return f"""(
    SELECT line_id, substr(heading, 2)::INT AS year, country_name AS country, if(isnan(cell), NULL, cell) AS amount
    FROM {wide_table} UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]+$'))))"""
