"""DuckDB reference SQL for ``queries.candidates``."""

from cornerlot.queries.shared_sql import (
    CANDIDATES,
    LOCATED_STORES,
    HAVERSINE_METRES,
    ROUNDED_FEATURES,
    STOPS,
    catchment_links,
    within_distance,
)

_CANDIDATE_AREA_LINKS = catchment_links(CANDIDATES, "candidate_id, city")

CANDIDATE_FEATURES = f"""
SELECT * FROM (SELECT DISTINCT candidate_id FROM candidate_sites)
LEFT JOIN (
    SELECT candidate_id, count(store_id) AS competitor_count_500m
    FROM {CANDIDATES} a LEFT JOIN {LOCATED_STORES} b ON {within_distance(500)} GROUP BY candidate_id) USING (candidate_id)
LEFT JOIN (
    SELECT candidate_id, min({HAVERSINE_METRES}) AS nearest_transit_distance_m
    FROM {CANDIDATES} a, {STOPS} b GROUP BY candidate_id) USING (candidate_id)
LEFT JOIN (SELECT candidate_id, {ROUNDED_FEATURES} FROM {_CANDIDATE_AREA_LINKS} GROUP BY candidate_id) USING (candidate_id)
"""

_PICK_CTES = ",".join(
    f"""
pick_{n} AS MATERIALIZED (
    SELECT city, {n} AS pick_no, candidate_id, sum(people) AS gain FROM uncovered_{n} GROUP BY city, candidate_id
    HAVING gain > 0 QUALIFY row_number() OVER (PARTITION BY city ORDER BY gain DESC, candidate_id) = 1),
uncovered_{n + 1} AS MATERIALIZED (
    SELECT * FROM uncovered_{n} ANTI JOIN (
        SELECT city, area_id FROM uncovered_{n} SEMI JOIN pick_{n} USING (candidate_id)) USING (city, area_id))"""
    for n in range(1, 6)
)

EXPANSION_PLAN = f"""
WITH uncovered_1 AS MATERIALIZED (SELECT city, candidate_id, area_id, people FROM {_CANDIDATE_AREA_LINKS} WHERE city IS NOT NULL),
{_PICK_CTES}
SELECT *, sum(gain) OVER (PARTITION BY city ORDER BY pick_no) AS covered_population
FROM (FROM pick_1 UNION ALL FROM pick_2 UNION ALL FROM pick_3 UNION ALL FROM pick_4 UNION ALL FROM pick_5)
"""
