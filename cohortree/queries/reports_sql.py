"""Reference SQL for the report queries."""

from cohortree.functions.display import PALETTE
from cohortree.queries.common_sql import FINITE

_COLOUR = f"{list(PALETTE)}[label % 10 + 1]"
_REPORTED = (
    "(SELECT * FROM saved_results WHERE year BETWEEN 1964 AND 2018 AND label >= 0)"
)

_NAME_INDEX = """(
    SELECT lower(text) AS spelling, alpha_3 AS iso_a3, matched_by FROM (
        SELECT name AS text, alpha_3, 1 AS rank, 'name' AS matched_by FROM country_registry
        UNION ALL SELECT common_name, alpha_3, 2, 'common_name' FROM country_registry
        UNION ALL SELECT alias_name, alpha_3, 3, 'alias' FROM country_aliases)
    QUALIFY row_number() OVER (PARTITION BY lower(text) ORDER BY rank, alpha_3) = 1)"""


def _with_iso_code_sql(relation: str) -> str:
    return f"(SELECT * EXCLUDE (spelling) FROM {relation} LEFT JOIN {_NAME_INDEX} ON lower(country) = spelling)"


MAPPABLE_REGIONS = """
SELECT * EXCLUDE (geometry) FROM world_shapes
WHERE pop_est > 0 AND NOT isnan(pop_est) AND name IS DISTINCT FROM 'Antarctica'
"""

CAPTIONS = f"""
SELECT year, max(label) + 1 AS cluster_count, 'YEAR: ' || year || ' - CLUSTER: ' || cluster_count AS caption
FROM {_REPORTED} GROUP BY year
"""

MAP_LAYER = f"""
SELECT row_id, shape_id, year, country, iso_a3, label, {_COLOUR} AS colour, caption
FROM {_with_iso_code_sql(_REPORTED)} JOIN ({MAPPABLE_REGIONS}) USING (iso_a3) JOIN ({CAPTIONS}) USING (year)
"""

SCATTER_SERIES = f"""
SELECT row_id, year, label::VARCHAR AS series,
       row_number() OVER (PARTITION BY year ORDER BY label, row_id) - 1 AS draw_order,
       co2 AS x, gdp AS y, country AS hover, {_COLOUR} AS colour
FROM {_REPORTED} WHERE {FINITE}
"""

ROW_COLOURS = f"SELECT row_id, year, label, {_COLOUR} AS colour FROM {_REPORTED}"

ROWS_BY_LABEL = f"SELECT * FROM {_REPORTED} ORDER BY year, label, row_id"

ROWS_WITH_REGIONS = f"""
SELECT row_id, shape_id, year, label, iso_a3, name, continent, pop_est
FROM {_with_iso_code_sql("saved_results")} JOIN ({MAPPABLE_REGIONS}) USING (iso_a3)
"""

MAP_COVERAGE = f"""
WITH used AS (FROM {_with_iso_code_sql("saved_results")} WHERE year BETWEEN 1964 AND 2018),
     map AS (FROM ({MAPPABLE_REGIONS}), (SELECT DISTINCT year FROM used))
SELECT year, CASE WHEN row_id IS NULL THEN 'left_only' WHEN shape_id IS NULL THEN 'right_only' ELSE 'both' END AS side,
       shape_id, row_id, iso_a3
FROM map FULL JOIN used USING (year, iso_a3)
"""

COVERED_POPULATION = f"""
WITH regions AS (SELECT * REPLACE (coalesce(continent, 'unknown') AS continent) FROM ({MAPPABLE_REGIONS})),
     members AS (SELECT DISTINCT year, label, iso_a3 FROM {_with_iso_code_sql("saved_results")})
SELECT year, label, continent, count(*) AS n_shapes, sum(pop_est) AS population,
       sum(pop_est) / (SELECT sum(pop_est) FROM regions r WHERE r.continent = regions.continent) AS population_share
FROM members JOIN regions USING (iso_a3) WHERE year IS NOT NULL AND label IS NOT NULL GROUP BY year, label, continent
"""

CODE_MATCHES = """
SELECT line_id, country_name, code, coalesce(by_code, by_name) AS iso_a3,
       CASE WHEN by_code IS NOT NULL THEN 'alpha_3' WHEN by_name IS NOT NULL THEN 'common_name' ELSE 'none' END
           AS matched_by
FROM (SELECT line_id, country_name, code,
             (SELECT min(alpha_3) FROM country_registry WHERE lower(alpha_3) = lower(code)) AS by_code,
             (SELECT min(alpha_3) FROM country_registry WHERE lower(common_name) = lower(code)) AS by_name
      FROM gdp_wide)
"""

COUNTRY_CODES = f"""
SELECT row_id, country, iso_a3, coalesce(matched_by, 'none') AS matched_by FROM {_with_iso_code_sql("panel_points")}
"""

UNRESOLVED_NAMES = f"""
SELECT country, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM {_with_iso_code_sql("saved_results")} WHERE country IS NOT NULL AND iso_a3 IS NULL GROUP BY country
"""
