"""DuckDB reference SQL for ``queries.competition``."""

from cornerlot.queries.shared_sql import (
    LOCATED_STORES,
    HAVERSINE_METRES,
    STOPS,
    within_distance,
)

_BEFORE_REFRESH = "< TIMESTAMPTZ '2024-12-25 00:00:00+00'"


def _pairs(radius_m: int) -> str:
    return f"{LOCATED_STORES} a JOIN {LOCATED_STORES} b ON {within_distance(radius_m)}"


COMPETITOR_COUNTS = f"SELECT a.store_id, count(*) - 1 AS competitor_count_500m FROM {_pairs(500)} GROUP BY a.store_id"

STORES_WITH_COUNTS = f"""
SELECT store_id, store_name, city, competitor_count_500m FROM stores LEFT JOIN ({COMPETITOR_COUNTS}) USING (store_id)
"""

TRANSIT_DISTANCES = f"""
SELECT store_id, min({HAVERSINE_METRES}) AS nearest_transit_distance_m FROM {LOCATED_STORES} a, {STOPS} b GROUP BY store_id
"""

COMPETITION_FEATURES = f"""
SELECT * EXCLUDE (listed_at, brand)
FROM {LOCATED_STORES} JOIN ({COMPETITOR_COUNTS}) USING (store_id) JOIN ({TRANSIT_DISTANCES}) USING (store_id)
"""

COMPETITOR_RINGS = f"""
SELECT store_id, count(*) FILTER (metres <= 100) - 1 AS within_100m, count(*) FILTER (metres <= 250) - 1 AS within_250m,
       count(*) FILTER (metres <= 500) - 1 AS within_500m, count(*) - 1 AS within_1000m
FROM (SELECT a.store_id, {HAVERSINE_METRES} AS metres FROM {_pairs(1000)}) GROUP BY store_id
"""

COMPETITOR_STRENGTH = f"""
WITH rivals AS (
    SELECT a.store_id, b.target_rating AS rating, b.target_is_successful AS label
    FROM {_pairs(500)} WHERE a.store_id <> b.store_id)
SELECT store_id, count(rating) AS rated_competitors, avg(rating) AS mean_competitor_rating,
       count(*) FILTER (label = 1) AS successful_competitors,
       if(target_rating IS NULL, NULL, count(*) FILTER (rating > target_rating)) AS better_rated
FROM {LOCATED_STORES} LEFT JOIN rivals USING (store_id) GROUP BY store_id, target_rating
"""

NEAREST_COMPETITORS = f"""
WITH reaches AS MATERIALIZED (
    SELECT a.store_id, a.latitude, a.longitude, min({HAVERSINE_METRES}, 6)[-1] AS reach
    FROM {LOCATED_STORES} a, {LOCATED_STORES} b GROUP BY ALL)
SELECT a.store_id, (row_number() OVER (PARTITION BY a.store_id ORDER BY {HAVERSINE_METRES}, b.store_id))::INT AS rank_no,
       b.store_id AS competitor_id, {HAVERSINE_METRES} AS distance_m
FROM reaches a, {LOCATED_STORES} b WHERE {HAVERSINE_METRES} <= reach AND a.store_id <> b.store_id QUALIFY rank_no <= 5
"""

NEAREST_SAME_BRAND = f"""
SELECT store_id, brand, first(other ORDER BY metres, other) AS sister_id, min(metres) AS distance_m,
       count(*) FILTER (metres <= 500) AS sisters_500m
FROM (SELECT a.store_id, a.brand, b.store_id AS other, {HAVERSINE_METRES} AS metres
      FROM {LOCATED_STORES} a JOIN {LOCATED_STORES} b ON a.brand = b.brand AND a.store_id <> b.store_id)
GROUP BY store_id, brand
"""

TRANSIT_ACCESS = f"""
WITH closest AS (
    SELECT store_id, min(stop_id) FILTER ({HAVERSINE_METRES} <= nearest_transit_distance_m) AS stop_id,
           min(nearest_transit_distance_m) AS distance_m
    FROM {LOCATED_STORES} a JOIN ({TRANSIT_DISTANCES}) USING (store_id), {STOPS} b GROUP BY store_id),
walkable AS (
    SELECT store_id, count(DISTINCT (b.latitude, b.longitude)) FILTER ({HAVERSINE_METRES} <= 400) AS short_walk,
           count(DISTINCT (b.latitude, b.longitude)) AS long_walk, count(DISTINCT agency) AS agencies
    FROM {LOCATED_STORES} a JOIN {STOPS} b ON {within_distance(800)} GROUP BY store_id)
SELECT store_id, stop_id, distance_m, coalesce(short_walk, 0) AS stops_400m, coalesce(long_walk, 0) AS stops_800m,
       coalesce(agencies, 0) AS agencies_800m
FROM {LOCATED_STORES} LEFT JOIN closest USING (store_id) LEFT JOIN walkable USING (store_id)
"""

COMPETITION_AT_LISTING = f"""
SELECT * FROM (
    SELECT a.store_id, count(*) - 1 AS competitor_count_500m
    FROM {_pairs(500)} WHERE b.listed_at <= a.listed_at GROUP BY a.store_id)
LEFT JOIN (
    SELECT store_id, min({HAVERSINE_METRES}) AS nearest_transit_distance_m
    FROM {LOCATED_STORES} a JOIN {STOPS} b ON added_at <= listed_at GROUP BY store_id) USING (store_id)
"""

REFRESHED_COMPETITION = f"""
SELECT * FROM ({COMPETITOR_COUNTS}) LEFT JOIN ({TRANSIT_DISTANCES}) USING (store_id)
LEFT JOIN (
    SELECT a.store_id, count(*) - 1 AS previous_count
    FROM {_pairs(500)} WHERE a.listed_at {_BEFORE_REFRESH} AND b.listed_at {_BEFORE_REFRESH} GROUP BY a.store_id) USING (store_id)
LEFT JOIN (
    SELECT store_id, min({HAVERSINE_METRES}) AS previous_distance_m
    FROM {LOCATED_STORES} a, {STOPS} b WHERE listed_at {_BEFORE_REFRESH} AND added_at {_BEFORE_REFRESH} GROUP BY store_id) USING (store_id)
"""


def _features_as_of(as_of_date: str) -> str:
    cutoff = f"TIMESTAMPTZ '{as_of_date} 00:00:00+00'"
    return f"""(
    WITH open_stores AS (
        FROM {LOCATED_STORES} WHERE store_id NOT IN (SELECT store_id FROM store_closures WHERE closed_at < {cutoff})),
    served AS (FROM {STOPS} WHERE stop_id NOT IN (SELECT stop_id FROM stop_removals WHERE removed_at < {cutoff}))
    FROM (SELECT a.store_id, count(*) - 1 AS rivals FROM open_stores a JOIN open_stores b ON {within_distance(500)} GROUP BY ALL)
    LEFT JOIN (SELECT store_id, min({HAVERSINE_METRES}) AS metres FROM open_stores a, served b GROUP BY ALL) USING (store_id))"""


COMPETITION_AFTER_CLOSURES = f"""
SELECT store_id, later.rivals AS competitor_count_500m, later.metres AS nearest_transit_distance_m,
       earlier.rivals AS previous_count, earlier.metres AS previous_distance_m
FROM {_features_as_of('2025-01-01')} later JOIN {_features_as_of('2024-12-25')} earlier USING (store_id)
"""
