"""DuckDB SQL equivalents of the queries in ``queries.stores``."""

from cornerlot.queries import shared_sql
from cornerlot.queries.shared_sql import (
    HAVERSINE_METRES,
    STOPS,
    STORES,
    nan_to_null,
    within_distance,
)

_LOCATED = shared_sql.LOCATED_STORES

# Label each id with its lowest reachable id. The edge list "links" (id, other) must be symmetric and have self-loops.
_CONNECTED_COMPONENTS_CTES = """
reached(root, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION SELECT root, other FROM reached JOIN links USING (id)),
roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""

STORE_TABLE_CHECKS = f"""
WITH present AS (SELECT column_name FROM (DESCRIBE stores))
SELECT 'has ' || wanted AS rule, wanted IN (FROM present) AS passed FROM unnest(['latitude', 'longitude']) t(wanted)
UNION ALL
SELECT 'lacks ' || unwanted, unwanted NOT IN (FROM present)
FROM unnest(['median_income', 'pop_density_sqkm', 'pct_age_20_39']) t(unwanted)
UNION ALL SELECT 'has located rows', count(*) > 0 FROM {_LOCATED}
"""

LOCATED_STORES = f"SELECT store_id, latitude, longitude FROM {_LOCATED}"

SUCCESS_LABELS = f"SELECT store_id, if(target_rating >= 4, 1, 0)::BIGINT AS target_is_successful FROM {STORES}"

STOP_COORDINATES = f"""
SELECT stop_id, {nan_to_null('stop_lat')} AS latitude, {nan_to_null('stop_lon')} AS longitude FROM transit_stops
"""

DISTINCT_STOP_COORDINATES = f"SELECT DISTINCT latitude, longitude FROM {STOPS}"

ROW_NUMBERS = "SELECT store_id, row_number() OVER (ORDER BY listed_at, store_id) - 1 AS source_row_id FROM stores"

MISPLACED_STORES = f"""
WITH centres AS (
    SELECT city, median(latitude) AS latitude, median(longitude) AS longitude FROM {_LOCATED} GROUP BY city),
measured AS (SELECT store_id, {HAVERSINE_METRES} AS distance_m FROM {_LOCATED} a JOIN centres b USING (city))
SELECT store_id, city,
       CASE WHEN distance_m IS NULL THEN 'missing' WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN distance_m > 10000 AND distance_m > 10 * median(distance_m) OVER (PARTITION BY city) THEN 'far'
       END AS problem,
       distance_m
FROM stores LEFT JOIN measured USING (store_id) QUALIFY problem IS NOT NULL
"""

DUPLICATE_STORES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.store_id AS id, b.store_id AS other
    FROM {_LOCATED} a JOIN {_LOCATED} b ON a.brand = b.brand AND {within_distance(50)}),
{_CONNECTED_COMPONENTS_CTES}
SELECT store_id, coalesce(root, store_id) AS business_id, count(*) OVER (PARTITION BY business_id) AS entries
FROM stores LEFT JOIN roots ON id = store_id
"""

DINING_DISTRICTS = f"""
WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.store_id AS id, b.store_id AS other FROM {_LOCATED} a JOIN {_LOCATED} b ON {within_distance(100)}),
core AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT * FROM near WHERE id IN (FROM core) AND other IN (FROM core)),
{_CONNECTED_COMPONENTS_CTES}
SELECT near.id AS store_id,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(root) > 0 THEN 'edge' ELSE 'alone' END AS kind,
       min(root) AS district_id
FROM near LEFT JOIN roots ON roots.id = near.other GROUP BY near.id
"""

TRANSIT_HUBS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.stop_id AS id, b.stop_id AS other FROM {STOPS} a JOIN {STOPS} b ON {within_distance(75)}),
{_CONNECTED_COMPONENTS_CTES}
SELECT root AS hub_id, arg_min(latitude, id) AS latitude, arg_min(longitude, id) AS longitude,
       count(*) AS stop_count, count(DISTINCT agency) AS agency_count
FROM {STOPS} JOIN roots ON id = stop_id GROUP BY root
"""

SUCCESS_ROLLUP = f"""
SELECT ['neighbourhood', 'city', 'all'][1 + grouping(city) + grouping(neighbourhood_name)] AS grain,
       city, neighbourhood_name, count(*) AS store_count, count(target_rating) AS rated_count,
       avg(target_rating) AS mean_rating, avg(target_is_successful) AS success_rate
FROM (SELECT * REPLACE (coalesce(nullif(neighbourhood_name, ''), 'Unknown') AS neighbourhood_name) FROM {STORES})
GROUP BY ROLLUP (city, neighbourhood_name)
"""

LARGEST_CHAINS = f"""
SELECT brand, count(*) AS outlets FROM {STORES} WHERE brand IS NOT NULL GROUP BY brand
QUALIFY 500 * outlets >= sum(outlets) OVER ()
"""

SURVIVAL_CURVES = """
WITH lives AS (
    SELECT city, target_is_successful, listed_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS year_end,
           (SELECT min(closed_at) FROM store_closures c WHERE c.store_id = s.store_id) AS closing
    FROM stores s),
ages AS (
    SELECT city, target_is_successful,
           ((epoch_us(least(closing, year_end)) - epoch_us(listed_at)) // 86400000000)::INT AS age_days,
           count(*) AS stores, count(*) FILTER (closing < year_end) AS closed
    FROM lives WHERE listed_at < year_end AND NOT coalesce(closing < listed_at, false)
    GROUP BY GROUPING SETS ((city, target_is_successful, age_days), (target_is_successful, age_days))),
risks AS (
    SELECT city, target_is_successful, age_days,
           (sum(stores) OVER (PARTITION BY city, target_is_successful ORDER BY age_days DESC))::BIGINT AS at_risk,
           closed, stores - closed AS still_open
    FROM ages)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY city, target_is_successful ORDER BY age_days) AS survival
FROM risks
"""
