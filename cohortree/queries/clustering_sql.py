"""Reference SQL for the nearest-neighbour queries, using brute-force pairwise distances."""

from cohortree.queries.common_sql import CLUSTERED_POINTS

_PAIRS = f"""(
    SELECT year, a.row_id, b.row_id AS peer_row_id, a.co2 <> b.co2 OR a.gdp <> b.gdp AS differ,
           (a.co2 - b.co2) * (a.co2 - b.co2) + (a.gdp - b.gdp) * (a.gdp - b.gdp) AS squared_distance
    FROM {CLUSTERED_POINTS} a JOIN {CLUSTERED_POINTS} b USING (year) WHERE a.row_id <> b.row_id)"""

CHEAPEST_PAIRS = f"""
SELECT year, scope, row_id AS left_row_id, peer_row_id AS right_row_id, squared_distance / 2 AS cost
FROM {_PAIRS}, (VALUES ('all'), ('distinct')) scopes (scope)
WHERE row_id < peer_row_id AND (differ OR scope = 'all')
QUALIFY row_number() OVER (PARTITION BY year, scope ORDER BY squared_distance, row_id, peer_row_id) = 1
"""

NEAREST_PEERS = f"""
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY squared_distance, peer_row_id))::INT AS peer_rank,
       year, peer_row_id, squared_distance
FROM {_PAIRS} QUALIFY peer_rank <= 3
"""
