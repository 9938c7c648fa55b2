"""SQL equivalents of the data quality queries."""

from cohortree.queries.common_sql import FINITE, POINTS, cells, latest_rows_sql


def _missing_cells_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, coalesce(name, 'total') AS column_name, count(*) AS n_cells,
       count(*) FILTER (cell IS NULL OR (name LIKE 'y%' AND cell IN ('nan', '-nan'))) AS n_missing
FROM (SELECT COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
GROUP BY ROLLUP (name)
"""


MISSING_CELLS = (
    f"{_missing_cells_sql('co2_wide')} UNION ALL {_missing_cells_sql('gdp_wide')}"
)

INDICATOR_COVERAGE = f"""
WITH c AS (SELECT country, count(DISTINCT line_id) AS lines, list(DISTINCT year) FILTER (amount <> 0) AS years
           FROM {cells("co2_wide")} WHERE country IS NOT NULL GROUP BY country),
     g AS (SELECT country, count(DISTINCT line_id) AS lines, list(DISTINCT year) FILTER (amount <> 0) AS years
           FROM {cells("gdp_wide")} WHERE country IS NOT NULL GROUP BY country)
SELECT country, CASE WHEN g.lines IS NULL THEN 'co2_only' WHEN c.lines IS NULL THEN 'gdp_only' ELSE 'both' END AS side,
       coalesce(c.lines, 0) AS co2_lines, coalesce(g.lines, 0) AS gdp_lines,
       coalesce(len(c.years), 0)::INT AS co2_years, coalesce(len(g.years), 0)::INT AS gdp_years,
       coalesce(len(list_intersect(c.years, g.years)), 0)::INT AS shared_years
FROM c FULL JOIN g USING (country)
"""

REJECTED_ROWS = """
WITH checked AS (
    SELECT *, CASE WHEN coalesce(country, '') = '' THEN 'no_country' WHEN year IS NULL THEN 'no_year'
                   WHEN isfinite(co2) IS NOT TRUE THEN 'bad_co2' WHEN isfinite(gdp) IS NOT TRUE THEN 'bad_gdp'
                   WHEN co2 = 0 OR gdp = 0 THEN 'zero_value' END AS flaw
    FROM panel_points)
SELECT row_id, country, year, coalesce(flaw, 'superseded') AS reason FROM checked
QUALIFY flaw IS NOT NULL OR row_id < max(row_id) OVER (PARTITION BY country, year, flaw)
"""

YEAR_SIZES = f"""
WITH years AS (SELECT range::INT AS year FROM range(1965, 2019) UNION SELECT year FROM panel_points)
SELECT year, count(row_id) AS n_rows, count(DISTINCT country) AS n_countries, count(*) FILTER ({FINITE}) AS n_points,
       count(DISTINCT (co2 + 0, gdp + 0)) FILTER ({FINITE}) AS n_distinct_points
FROM years LEFT JOIN panel_points USING (year) WHERE year IS NOT NULL GROUP BY year
"""

DUPLICATE_KEYS = """
SELECT country, year, count(*) AS n_rows,
       count(DISTINCT (coalesce(co2 + 0, 'NaN'), coalesce(gdp + 0, 'NaN'))) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM panel_points WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country, year HAVING count(*) > 1
"""

GRID_DENSITY = f"""
SELECT year, floor(co2 / 0.5)::BIGINT AS co2_cell, floor(gdp / 0.125)::BIGINT AS gdp_cell, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share, avg(co2) AS co2_mean, avg(gdp) AS gdp_mean
FROM {POINTS} WHERE abs(co2) < 1e15 AND abs(gdp) < 1e15 GROUP BY year, co2_cell, gdp_cell
"""

FARTHEST_POINTS = f"""
WITH offsets AS (
    SELECT *, co2 - avg(co2) OVER y AS dx, gdp - avg(gdp) OVER y AS dy,
           min(co2) OVER y = max(co2) OVER y AND min(gdp) OVER y = max(gdp) OVER y AS constant
    FROM {POINTS} WINDOW y AS (PARTITION BY year)
), distances AS (SELECT *, if(constant, 0, dx * dx + dy * dy) AS squared_distance FROM offsets)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY squared_distance DESC, row_id))::INT AS outlier_rank,
       row_id, country, squared_distance,
       squared_distance / nullif(sum(squared_distance) OVER (PARTITION BY year), 0) AS sse_share
FROM distances QUALIFY outlier_rank <= 10
"""

CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY co2) + (count(*) OVER (PARTITION BY year, co2) - 1) / 2 AS x,
              rank() OVER (PARTITION BY year ORDER BY gdp) + (count(*) OVER (PARTITION BY year, gdp) - 1) / 2 AS y
    FROM {POINTS})
SELECT year, count(*) AS n_points,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(co2, gdp) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM ranked GROUP BY year
"""

GROWTH_RATES = f"""
SELECT country, count(*)::INT AS n_years,
       if(min(co2) = max(co2), 0, regr_slope(ln(co2), year)) AS co2_growth,
       if(min(gdp) = max(gdp), 0, regr_slope(ln(gdp), year)) AS gdp_growth,
       gdp_growth > 0 AND co2_growth < 0 AS decoupled
FROM {latest_rows_sql(f"FROM {POINTS} WHERE co2 > 0 AND gdp > 0")} GROUP BY country HAVING count(*) > 1
"""
