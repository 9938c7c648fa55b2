"""SQL equivalents of the saved cluster queries, derived from the metric definitions."""

from cohortree.queries.common_sql import (
    CENTROIDS,
    LABELLED_POINTS,
    LABELLED_ROWS,
    SQUARED_CENTROID_DISTANCE,
    latest_rows_sql,
)

_SSE = """if(min(co2) = max(co2) AND min(gdp) = max(gdp), 0, count(*) * (var_pop(co2) + var_pop(gdp)))"""
_MEMBERSHIPS = latest_rows_sql(f"FROM {LABELLED_ROWS}")

TOP_LABEL_ROWS = f"""
SELECT * FROM {LABELLED_ROWS} QUALIFY row_number() OVER (PARTITION BY year ORDER BY label DESC, row_id) = 1
"""

CLUSTER_COUNTS = f"""
SELECT year, label + 1 AS cluster_count, labels_used, row_id AS top_row_id, country AS top_country,
       'YEAR: ' || year || ' - CLUSTER: ' || (label + 1) AS caption
FROM ({TOP_LABEL_ROWS})
JOIN (SELECT year, count(DISTINCT label)::INT AS labels_used FROM {LABELLED_ROWS} GROUP BY year) USING (year)
"""

FIRST_CLUSTER_ROWS = f"SELECT * FROM {LABELLED_ROWS} WHERE label = 0"

CLUSTER_SIZES = (
    f"SELECT year, label, count(*) AS n_rows FROM {LABELLED_ROWS} GROUP BY year, label"
)

CLUSTER_CENTROIDS = (
    f"SELECT year, label, co2_mean AS co2, gdp_mean AS gdp FROM {CENTROIDS}"
)

CLUSTER_ERRORS = f"""
SELECT year, label, sum({SQUARED_CENTROID_DISTANCE}) AS sse
FROM {LABELLED_POINTS} JOIN {CENTROIDS} USING (year, label) GROUP BY year, label
"""

CLUSTER_PROFILES = f"""
SELECT year, label, n_points, n_points / sum(n_points) OVER (PARTITION BY year) AS year_share, co2_mean, gdp_mean, sse
FROM {CENTROIDS} JOIN ({CLUSTER_ERRORS}) USING (year, label)
"""

CLUSTER_PAIRS = f"""
SELECT year, a.label AS left_label, b.label AS right_label
FROM {CENTROIDS} a JOIN {CENTROIDS} b USING (year) WHERE a.label < b.label
"""

MERGE_COSTS = f"""
WITH errors AS ({CLUSTER_ERRORS}), unions AS (
    SELECT year, left_label, right_label, count(*) AS n_points, {_SSE} AS cost
    FROM ({CLUSTER_PAIRS}) JOIN {LABELLED_POINTS} USING (year)
    WHERE label IN (left_label, right_label) GROUP BY year, left_label, right_label)
SELECT u.*, cost - a.sse - b.sse AS increase,
       row_number() OVER (PARTITION BY u.year ORDER BY cost, left_label, right_label) = 1 AS is_next
FROM unions u JOIN errors a ON (a.year, a.label) = (u.year, left_label)
              JOIN errors b ON (b.year, b.label) = (u.year, right_label)
"""

CENTROID_DISTANCES = f"""
SELECT row_id, year, p.label, max({SQUARED_CENTROID_DISTANCE}) FILTER (c.label = p.label) AS squared_distance,
       first(c.label ORDER BY {SQUARED_CENTROID_DISTANCE}, c.label <> p.label, c.label) AS nearest_label,
       nearest_label <> p.label AS misplaced
FROM {LABELLED_POINTS} p JOIN {CENTROIDS} c USING (year) GROUP BY row_id, year, p.label
"""

EXEMPLARS = f"""
SELECT year, label,
       (row_number() OVER (PARTITION BY year, label ORDER BY round({SQUARED_CENTROID_DISTANCE}, 9), row_id))::INT AS member_rank,
       row_id, country, co2, gdp
FROM {LABELLED_POINTS} JOIN {CENTROIDS} USING (year, label) QUALIFY member_rank <= 5
"""

VARIANCE_SPLIT = f"""
WITH years AS (SELECT year, count(*) AS n_points, {_SSE} AS total_sse FROM {LABELLED_POINTS} GROUP BY year),
     clusters AS (SELECT year, count(*)::INT AS n_clusters, sum(sse) AS within_sse
                  FROM ({CLUSTER_ERRORS}) GROUP BY year)
SELECT year, n_points, n_clusters, total_sse, within_sse, if(n_clusters = 1, 0, total_sse - within_sse) AS between_sse,
       between_sse / nullif(total_sse, 0) AS explained_share,
       between_sse / nullif(n_clusters - 1, 0) / nullif(within_sse / nullif(n_points - n_clusters, 0), 0)
           AS variance_ratio
FROM years JOIN clusters USING (year)
"""

SQUARED_SILHOUETTES = f"""
WITH means AS (
    SELECT year, p.label, p.row_id, q.label AS other, avg((p.co2 - q.co2) ** 2 + (p.gdp - q.gdp) ** 2) AS distance
    FROM {LABELLED_POINTS} p JOIN {LABELLED_POINTS} q USING (year) WHERE p.row_id <> q.row_id GROUP BY ALL
), scores AS (
    SELECT year, label, min(distance) FILTER (other = label) AS a, min(distance) FILTER (other <> label) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM means GROUP BY year, label, row_id HAVING b IS NOT NULL)
SELECT year, label, count(*) AS n_points, avg(score) AS silhouette, count(*) FILTER (score < 0) AS n_negative
FROM scores GROUP BY year, label
"""

TRANSITIONS = f"""
WITH m AS {_MEMBERSHIPS}, later AS (SELECT country, year - 1 AS year, label FROM m)
SELECT year, m.label AS from_label, later.label AS to_label, count(*) AS n_countries
FROM m FULL JOIN later USING (country, year)
WHERE year IN (SELECT year FROM m) AND year IN (SELECT year FROM later) GROUP BY ALL
"""

RAND_INDICES = f"""
WITH m AS {_MEMBERSHIPS}, moves AS (
    SELECT m.year, m.country, m.label AS was, n.label AS became
    FROM m JOIN m n ON n.country = m.country AND n.year = m.year + 1
), pairs AS (
    SELECT year, count(DISTINCT p.country) + 1 AS n_countries, count(*) AS t, count_if(p.was = q.was) AS a,
           count_if(p.became = q.became) AS b, count_if(p.was = q.was AND p.became = q.became) AS c
    FROM moves p JOIN moves q USING (year) WHERE p.country < q.country GROUP BY year)
SELECT year, n_countries, (t - a - b + 2 * c) / t AS rand_index,
       coalesce((c - a * b / t) / nullif((a + b) / 2 - a * b / t, 0), 1) AS adjusted_rand
FROM pairs
"""

LINEAGE = f"""
WITH RECURSIVE m AS (SELECT *, count(*) OVER (PARTITION BY year, label) AS size FROM {_MEMBERSHIPS}), links AS (
    SELECT n.year, n.label, m.label AS previous_label
    FROM m JOIN m n ON n.country = m.country AND n.year = m.year + 1
    GROUP BY ALL HAVING 2 * count(*) > greatest(max(m.size), max(n.size))
), clusters AS (
    SELECT DISTINCT year, label, size AS n_countries, previous_label FROM m LEFT JOIN links USING (year, label)
), lines AS (
    SELECT *, year AS origin_year, label AS origin_label FROM clusters WHERE previous_label IS NULL
    UNION ALL
    SELECT c.*, origin_year, origin_label
    FROM clusters c JOIN lines ON lines.year = c.year - 1 AND lines.label = c.previous_label)
SELECT * FROM lines
"""

TIER_SPELLS = f"""
WITH m AS {latest_rows_sql(f"FROM {LABELLED_ROWS} WHERE isfinite(co2)")}, tiers AS (
    SELECT year, label,
           CASE row_number() OVER (PARTITION BY year ORDER BY if(min(co2) = max(co2), min(co2), avg(co2)), label)
                WHEN 1 THEN 'low' WHEN count(*) OVER (PARTITION BY year) THEN 'high' ELSE 'middle' END AS tier
    FROM m GROUP BY year, label
), stays AS (
    SELECT country, year, tier, year - row_number() OVER (PARTITION BY country, tier ORDER BY year) AS spell
    FROM m JOIN tiers USING (year, label))
SELECT country, min(year) AS first_year, max(year) AS last_year, tier, count(*)::INT AS n_years
FROM stays GROUP BY country, tier, spell
"""

LIFELONG_PEERS = f"""
SELECT country, len(history)::INT AS n_years, min(country) OVER peers AS peer_group, count(*) OVER peers AS group_size
FROM (SELECT country, list([year, label] ORDER BY year) AS history FROM {_MEMBERSHIPS} GROUP BY country)
WINDOW peers AS (PARTITION BY history)
"""
