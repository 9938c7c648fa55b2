"""Reference SQL for the final results of the update queries, computed over the whole feed in one batch."""

from cohortree.queries.common_sql import (
    CENTROIDS,
    POINTS,
    SQUARED_CENTROID_DISTANCE,
    latest_rows_sql,
)
from cohortree.queries.files_sql import TYPED_PANEL_LINES

_FIGURE_KEY = "country, indicator_name, year"
_UPDATES = """(
    SELECT DISTINCT *, if(withdrawn OR isnan(amount) OR amount = 0, NULL, amount) AS state FROM indicator_updates
    WHERE country IS NOT NULL AND year IS NOT NULL AND indicator_name IN ('co2', 'gdp'))"""
_LATEST = f"""(
    SELECT * FROM {_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY published_at DESC, update_id DESC) = 1)"""
_CO2 = f"(FROM {_LATEST} WHERE indicator_name = 'co2')"
_GDP = f"(FROM {_LATEST} WHERE indicator_name = 'gdp')"

REVISED_PANEL = f"""
SELECT * FROM (
    SELECT country, year,
           if(c.update_id IS NULL, if(isnan(p.co2), NULL, p.co2), c.state) AS co2,
           if(g.update_id IS NULL, if(isnan(p.gdp), NULL, p.gdp), g.state / 10000) AS gdp,
           CASE WHEN row_id IS NULL THEN 'inserted' WHEN coalesce(c.update_id, g.update_id) IS NULL THEN 'kept'
                ELSE 'updated' END AS status
    FROM {latest_rows_sql("FROM panel_points")} p
    FULL JOIN {_CO2} c USING (country, year) FULL JOIN {_GDP} g USING (country, year))
WHERE co2 IS NOT NULL OR gdp IS NOT NULL
"""

VERSIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS opens
    FROM {_UPDATES} WINDOW w AS (PARTITION BY {_FIGURE_KEY} ORDER BY published_at, update_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY {_FIGURE_KEY} ORDER BY published_at, update_id)::INT AS version_no
    FROM marked)
SELECT {_FIGURE_KEY}, version_no, min(state) AS amount, count(*) AS n_updates,
       make_timestamp(epoch_us(min(published_at))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY {_FIGURE_KEY} ORDER BY version_no) AS valid_to
FROM numbered GROUP BY {_FIGURE_KEY}, version_no
"""

PAST_FIGURES = f"""
SELECT * FROM (
    SELECT {_FIGURE_KEY}, amount, version_no FROM ({VERSIONS}) WHERE valid_from <= TIMESTAMP '2022-12-01'
    QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY version_no DESC) = 1)
WHERE amount IS NOT NULL
"""

CURRENT_FIGURES = f"""
SELECT {_FIGURE_KEY}, amount, update_id, make_timestamp(epoch_us(published_at)) AS published_at, footnote
FROM {_LATEST} WHERE state IS NOT NULL
"""

PAIRED_FIGURES = f"""
SELECT country, year, c.state AS co2, g.state / 10000 AS gdp,
       make_timestamp(epoch_us(greatest(c.published_at, g.published_at))) AS as_of
FROM {_CO2} c JOIN {_GDP} g USING (country, year) WHERE c.state IS NOT NULL AND g.state IS NOT NULL
"""

FILLED_FIGURES = f"""
SELECT {_FIGURE_KEY}, last_value(state IGNORE NULLS) OVER w AS amount,
       max(year) FILTER (state IS NOT NULL) OVER w AS donor_year
FROM {_LATEST} latest WHERE NOT withdrawn AND latest.amount IS DISTINCT FROM 0
WINDOW w AS (PARTITION BY country, indicator_name ORDER BY year)
"""

DAILY_QUALITY = """
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day,
       coalesce(indicator_name, 'unknown') AS indicator_name,
       count(*) AS n_updates, count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (NOT withdrawn AND (amount IS NULL OR isnan(amount))) AS n_missing,
       count(*) FILTER (NOT withdrawn AND amount = 0) AS n_zero,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT ON (update_id) * FROM indicator_updates) GROUP BY 1, 2
"""

INGESTED_LINES = f"SELECT * FROM ({TYPED_PANEL_LINES}) WHERE COLUMNS(['country', 'year', 'co2', 'gdp']) IS NOT NULL"

NEAREST_SAVED_CLUSTERS = f"""
WITH centroids AS {CENTROIDS}, dated AS (
    SELECT *, (SELECT max(year) FROM centroids c WHERE c.year <= p.year) AS model_year FROM {POINTS} p)
SELECT row_id, dated.year, model_year, label, {SQUARED_CENTROID_DISTANCE} AS squared_distance
FROM dated LEFT JOIN centroids ON centroids.year = model_year
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY squared_distance, label) = 1
"""
