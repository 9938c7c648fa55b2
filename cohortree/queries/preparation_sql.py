"""SQL equivalents of the preparation queries."""

from cohortree.queries.common_sql import (
    CLUSTERED_POINTS,
    POINTS,
    cells,
    latest_rows_sql,
)
from cohortree.queries.files_sql import WIDE_FILE_CELLS

_KNOWN_CODE = """EXISTS (
    SELECT 1 FROM country_registry WHERE lower(code) = lower(alpha_3) OR lower(code) = lower(common_name))"""
_CO2 = cells("co2_wide")
_GDP = cells("gdp_wide")
_COUNTRY_GDP = cells(f"(SELECT * FROM gdp_wide WHERE {_KNOWN_CODE})")
_USABLE = "country <> '' AND amount IS DISTINCT FROM 0"


def _forward_fill_sql(source: str, partition_clause: str = "") -> str:
    return f"""(
    SELECT line_id, year, country, amount AS own, last_value(amount IGNORE NULLS) OVER w AS filled,
           last_value(if(amount IS NULL, NULL, country) IGNORE NULLS) OVER w AS donor_country,
           last_value(if(amount IS NULL, NULL, year) IGNORE NULLS) OVER w AS donor_year
    FROM {source} WHERE {_USABLE} WINDOW w AS ({partition_clause} ORDER BY country, year, line_id))"""


def _panel_sql(co2_source: str, gdp_source: str, partition_clause: str = "") -> str:
    return f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY country, year, c.line_id, g.line_id) - 1 AS row_index,
           country, year, c.filled AS co2, g.filled / 10000 AS gdp
    FROM {_forward_fill_sql(co2_source, partition_clause)} c JOIN {_forward_fill_sql(gdp_source, partition_clause)} g USING (country, year) WHERE g.filled IS NOT NULL)
WHERE co2 IS NOT NULL
"""


def _cell_outcomes_sql(indicator: str, source: str, recognised_source: str) -> str:
    outcomes = (
        "nameless",
        "unknown_code",
        "zero",
        "observed",
        "filled_own",
        "filled_other",
        "unfilled",
    )
    return f"""
SELECT '{indicator}' AS indicator_name, year, {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in outcomes)}
FROM (
    SELECT year, CASE WHEN coalesce(c.country, '') = '' THEN 'nameless' WHEN r.country IS NULL THEN 'unknown_code'
                      WHEN c.amount = 0 THEN 'zero' WHEN c.amount IS NOT NULL THEN 'observed'
                      WHEN donor_country = c.country THEN 'filled_own'
                      WHEN donor_country IS NOT NULL THEN 'filled_other' ELSE 'unfilled' END AS fate
    FROM {source} c LEFT JOIN {recognised_source} r USING (line_id, year)
    LEFT JOIN {_forward_fill_sql(recognised_source)} f USING (line_id, year))
GROUP BY year
"""


COUNTRY_PANEL = _panel_sql(_CO2, _COUNTRY_GDP)

GROUP_PANEL = _panel_sql(_CO2, _GDP)

WITHIN_COUNTRY_FILL_PANEL = _panel_sql(_CO2, _COUNTRY_GDP, "PARTITION BY country")

PANEL_FROM_FILES = _panel_sql(
    *(
        f"(FROM ({WIDE_FILE_CELLS}) WHERE indicator_name = '{name}')"
        for name in ("co2", "gdp")
    )
)

CELL_OUTCOMES = f"{_cell_outcomes_sql('co2', _CO2, _CO2)} UNION ALL {_cell_outcomes_sql('gdp', _GDP, _COUNTRY_GDP)}"

PANEL_DIFFERENCES = f"""
WITH c AS (SELECT country, year, count(*) AS n, max(gdp) AS gdp FROM ({COUNTRY_PANEL}) GROUP BY country, year),
     g AS (SELECT country, year, count(*) AS n, max(gdp) AS gdp FROM ({GROUP_PANEL}) GROUP BY country, year)
SELECT country, year,
       CASE WHEN c.n IS NULL THEN 'groups_only' WHEN c.n IS DISTINCT FROM g.n THEN 'row_count' ELSE 'gdp' END
           AS difference,
       coalesce(c.n, 0) AS rows_countries, coalesce(g.n, 0) AS rows_groups, c.gdp AS gdp_countries, g.gdp AS gdp_groups
FROM c FULL JOIN g USING (country, year)
WHERE c.n IS DISTINCT FROM g.n OR c.gdp IS DISTINCT FROM g.gdp
"""

FIRST_GDP_ROWS = f"""
SELECT (row_number() OVER (ORDER BY country, year, line_id))::INT AS row_no, country, year, filled / 10000 AS gdp
FROM {_forward_fill_sql(_COUNTRY_GDP)} WHERE filled IS NOT NULL QUALIFY row_no <= 5
"""

LONG_SERIES = f"SELECT 'co2' AS indicator_name, * FROM {_CO2} UNION ALL SELECT 'gdp', * FROM {_GDP}"

NON_ZERO_CELLS = f"SELECT * FROM ({LONG_SERIES}) WHERE amount IS DISTINCT FROM 0"

RESCALED_GDP = f"SELECT line_id, year, country, amount / 10000 AS gdp FROM {_GDP}"

FILLED_CO2 = f"""
SELECT line_id, year, country, filled AS co2, donor_country, donor_year,
       coalesce(donor_country <> country, false) AS borrowed
FROM {_forward_fill_sql(_CO2)}
"""

PAIRED_CELLS = f"""
SELECT country, year, c.line_id AS co2_line_id, c.amount AS co2, g.line_id AS gdp_line_id, g.amount AS gdp
FROM (FROM {_CO2} WHERE {_USABLE}) c JOIN (FROM {_GDP} WHERE {_USABLE}) g USING (country, year)
"""

INTERPOLATED_SERIES = f"""
WITH known AS {latest_rows_sql(f"FROM {POINTS} WHERE year BETWEEN 1960 AND 2020 AND co2 <> 0 AND gdp <> 0")},
     years AS (SELECT country, unnest(generate_series(min(year), max(year)))::INT AS year FROM known GROUP BY country)
SELECT y.country, y.year,
       if(a.year = b.year, a.co2, a.co2 + (b.co2 - a.co2) * (y.year - a.year) / (b.year - a.year)) AS co2,
       if(a.year = b.year, a.gdp, a.gdp + (b.gdp - a.gdp) * (y.year - a.year) / (b.year - a.year)) AS gdp,
       a.year <> b.year AS interpolated
FROM years y
ASOF JOIN known a ON y.country = a.country AND y.year >= a.year
ASOF JOIN known b ON y.country = b.country AND y.year <= b.year
"""

CLUSTERED_YEAR_ROWS = "SELECT * FROM panel_points WHERE year BETWEEN 1965 AND 2018"

COMPLETE_ROWS = """
SELECT * FROM panel_points WHERE country IS NOT NULL AND year IS NOT NULL AND NOT isnan(co2) AND NOT isnan(gdp)
"""

CLUSTERING_COLUMNS = "SELECT row_id, year, co2, gdp FROM panel_points"

_PANEL_ORDER = "ORDER BY country NULLS FIRST, year NULLS FIRST, row_id"

SORTED_PANEL = f"SELECT * FROM panel_points {_PANEL_ORDER}"

NUMBERED_POINTS = f"""
SELECT *, row_number() OVER (PARTITION BY year ORDER BY row_id) - 1 AS point_id FROM {CLUSTERED_POINTS}
"""

NUMBERED_PANEL = (
    f"SELECT *, row_number() OVER ({_PANEL_ORDER}) - 1 AS row_index FROM panel_points"
)
