"""DuckDB reference SQL for ``queries.catchments``."""

from cornerlot.queries.shared_sql import (
    CENTRED_AREAS,
    LOCATED_STORES,
    PLANAR_METRES,
    ROUNDED_FEATURES,
    STOPS,
    STORES,
    VERTICES,
    catchment_links,
    project_points,
)

_STORE_AREA_LINKS = catchment_links(LOCATED_STORES, "store_id")

PROJECTED_STORES = f"SELECT store_id, x, y FROM {project_points(STORES)}"

CATCHMENT_LINKS = f"SELECT store_id, area_id, distance_m FROM {_STORE_AREA_LINKS}"

DEMOGRAPHIC_FEATURES = f"""
SELECT * EXCLUDE (listed_at, brand)
FROM {STORES} LEFT JOIN (SELECT store_id, {ROUNDED_FEATURES} FROM {_STORE_AREA_LINKS} GROUP BY store_id) USING (store_id)
"""

RADIUS_SWEEP = f"""
SELECT s.store_id, radius_m, count(area_id) AS areas, sum(population_2021) AS population, {ROUNDED_FEATURES}
FROM (SELECT store_id, unnest([500, 1000, 2000]) AS radius_m FROM {LOCATED_STORES}) s
LEFT JOIN {catchment_links(LOCATED_STORES, 'store_id', 2000)} l ON l.store_id = s.store_id AND distance_m <= radius_m
GROUP BY s.store_id, radius_m
"""

SHARED_DEMAND = f"""
SELECT store_id, coalesce(sum(people), 0) AS residents, coalesce(sum(people / rivals), 0) AS shared_residents
FROM {LOCATED_STORES} LEFT JOIN (
    SELECT store_id, people, count(*) OVER (PARTITION BY area_id) AS rivals FROM {_STORE_AREA_LINKS}) USING (store_id)
GROUP BY store_id
"""

UNDERSERVED_AREAS = f"""
WITH homes AS (
    SELECT a.region_code, a.area_id, sum(b.people) AS residents
    FROM {CENTRED_AREAS} a JOIN {CENTRED_AREAS} b ON {PLANAR_METRES} <= 1000 GROUP BY a.region_code, a.area_id),
served AS (
    SELECT homes.*, count(store_id) AS store_count, residents / (store_count + 1) AS residents_per_store
    FROM homes LEFT JOIN (SELECT area_id, store_id FROM {_STORE_AREA_LINKS}) USING (area_id)
    GROUP BY region_code, homes.area_id, residents)
SELECT region_code,
       (row_number() OVER (PARTITION BY region_code ORDER BY residents_per_store DESC, area_id))::INT AS rank_no,
       area_id, residents, store_count, residents_per_store
FROM served QUALIFY rank_no <= 10
"""

_GRID_CELL_COLUMNS = (
    "floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y"
)

MARKET_GRID = f"""
SELECT cell_x, cell_y, coalesce(shops, 0) AS store_count, coalesce(successes, 0) AS successful_count, mean_rating,
       coalesce(positions, 0) AS stop_count, population
FROM (SELECT {_GRID_CELL_COLUMNS}, count(*) AS shops, count(*) FILTER (target_is_successful = 1) AS successes,
             avg(target_rating) AS mean_rating
      FROM {project_points(LOCATED_STORES)} GROUP BY ALL)
FULL JOIN (SELECT {_GRID_CELL_COLUMNS}, count(DISTINCT (latitude, longitude)) AS positions FROM {project_points(STOPS)} GROUP BY ALL)
    USING (cell_x, cell_y)
FULL JOIN (SELECT {_GRID_CELL_COLUMNS}, sum(population_2021) AS population FROM {CENTRED_AREAS} GROUP BY ALL) USING (cell_x, cell_y)
"""

HOME_AREAS = f"""
WITH areas AS MATERIALIZED {CENTRED_AREAS},
edges AS MATERIALIZED (
    SELECT area_id, part_no, ring_no, longitude AS x1, latitude AS y1, lead(longitude) OVER ring AS x2,
           lead(latitude) OVER ring AS y2
    FROM {VERTICES} WHERE area_id IN (SELECT area_id FROM areas)
    WINDOW ring AS (PARTITION BY area_id, part_no, ring_no ORDER BY place) QUALIFY x2 IS NOT NULL),
rings AS (
    SELECT store_id, area_id, part_no, ring_no,
           bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
                   AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS is_on,
           count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
                            AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1 AS is_in
    FROM {LOCATED_STORES} JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2) GROUP BY ALL),
holding AS (
    SELECT store_id, area_id FROM rings GROUP BY store_id, area_id, part_no
    HAVING bool_or(ring_no = 1 AND (is_on OR is_in)) AND NOT bool_or(ring_no > 1 AND is_in AND NOT is_on))
SELECT store_id, area_id, region_code, median_income, pop_density_sqkm
FROM stores LEFT JOIN (SELECT store_id, min(area_id) AS area_id FROM holding GROUP BY store_id) USING (store_id)
LEFT JOIN areas USING (area_id)
"""
