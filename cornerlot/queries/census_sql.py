"""DuckDB reference SQL for ``queries.census``."""

from cornerlot.queries.shared_sql import (
    AGE_SHARE,
    AREAS,
    CENTRED_AREAS,
    CENTROIDS,
    CURRENT_AREAS,
    DENSITY,
    INCOME,
    PLANAR_METRES,
    ROUNDED_FEATURES,
    STOPS,
    VERTICES,
    project_points,
)

NAMED_MEASURES = f"SELECT * EXCLUDE (dataset, region_code, geo_level) FROM {AREAS}"

HOME_REGION_AREAS = f"""
SELECT * EXCLUDE (dataset, region_code, geo_level)
FROM {CURRENT_AREAS} LEFT JOIN (
    SELECT area_id, max(part_no)::INT AS polygons, (count(*) FILTER (ring_no > 1 AND place = 1))::INT AS holes,
           count(*)::INT AS vertices, min(longitude) AS west, max(longitude) AS east, min(latitude) AS south,
           max(latitude) AS north
    FROM {VERTICES} GROUP BY area_id) USING (area_id)
WHERE region_code = '59933'
"""

AREA_CENTROIDS = f"SELECT area_id, x, y, area_sqkm FROM census_areas LEFT JOIN {CENTROIDS} USING (area_id)"

AREA_AGE_SHARES = (
    f"SELECT area_id, {AGE_SHARE} AS pct_age_20_39 FROM {AREAS} GROUP BY area_id"
)

REGION_DEMOGRAPHICS = f"""
SELECT dataset, region_code, geo_level, count(*) AS areas,
       count(*) - count(population_2021 + pop_density_sqkm + median_income + age_20_24 + age_25_29 + age_30_34
                        + age_35_39) AS incomplete_areas,
       sum(population_2021) AS population, {INCOME} AS median_income, {DENSITY} AS pop_density_sqkm,
       {AGE_SHARE} AS pct_age_20_39
FROM {AREAS} GROUP BY dataset, region_code, geo_level
"""

_BY_REGION = f"FROM {CURRENT_AREAS} GROUP BY region_code"

REGION_POPULATION = (
    f"SELECT region_code, sum(population_2021) AS population {_BY_REGION}"
)

REGION_INCOME = f"SELECT region_code, {INCOME} AS median_income {_BY_REGION}"

REGION_DENSITY = f"SELECT region_code, {DENSITY} AS pop_density_sqkm {_BY_REGION}"

REGION_AGE_SHARE = f"SELECT region_code, {AGE_SHARE} AS pct_age_20_39 {_BY_REGION}"

ROUNDED_REGION_FEATURES = f"SELECT region_code, {ROUNDED_FEATURES} {_BY_REGION}"

TRANSIT_COVERAGE = f"""
SELECT region_code, sum(people) AS population, sum(if(walk <= 400, people, 0)) AS covered_population,
       100 * covered_population / nullif(population, 0) AS pct_covered,
       sum(people * walk) / nullif(population, 0) AS mean_distance_m
FROM (SELECT region_code, people, min({PLANAR_METRES}) AS walk
      FROM {CENTRED_AREAS} a LEFT JOIN {project_points(STOPS)} b ON true GROUP BY area_id, region_code, people)
GROUP BY region_code
"""
