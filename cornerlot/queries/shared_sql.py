"""Common DuckDB SQL fragments. They use brute-force pairwise comparisons and share no logic with the Spark code."""

NULL_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def nan_to_null(column: str) -> str:
    """Build an expression that casts ``column`` to DOUBLE and replaces NaN with NULL."""
    return f"if(isnan({column}), NULL, {column}::DOUBLE)"


STORES = f"""(
    SELECT * REPLACE ({nan_to_null('latitude')} AS latitude, {nan_to_null('longitude')} AS longitude,
                      {nan_to_null('target_rating')} AS target_rating),
           lower(nullif(trim(store_name, ' '), '')) AS brand
    FROM stores)"""

LOCATED_STORES = f"(SELECT * FROM {STORES} WHERE latitude + longitude IS NOT NULL)"

STOPS = """(
    SELECT DISTINCT stop_id, agency, stop_lat AS latitude, stop_lon AS longitude, added_at
    FROM transit_stops WHERE isfinite(stop_lat) AND isfinite(stop_lon))"""

CANDIDATES = """(
    SELECT DISTINCT candidate_id, city, latitude, longitude
    FROM candidate_sites WHERE isfinite(latitude) AND isfinite(longitude))"""

# Haversine distance in metres between the rows aliased "a" and "b".
HAVERSINE_METRES = """(2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))"""

PLANAR_METRES = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"


def within_distance(radius_m: float) -> str:
    """Build a join condition matching rows "a" and "b" that are at most ``radius_m`` metres apart.

    A degree of latitude is over 100 km, so a latitude range filter can safely prune the join.
    """
    max_lat_delta = radius_m / 100_000
    return f"b.latitude BETWEEN a.latitude - {max_lat_delta} AND a.latitude + {max_lat_delta} AND {HAVERSINE_METRES} <= {radius_m}"


def project_points(points: str) -> str:
    """Build a subquery that projects ``points`` to EPSG:3347, adding ``x`` and ``y`` columns.

    Uses Snyder's equations 14-1, 14-2, 15-7 and 15-9.
    """
    return f"""(
    SELECT * EXCLUDE (e, phi, rho, theta),
           6200000 + rho * sin(theta) AS x, 3000000 + 3083163.291892266e0 - rho * cos(theta) AS y
    FROM (SELECT *, sqrt((2 - 1 / 298.257222101e0) / 298.257222101e0) AS e, radians(latitude) AS phi,
                 11239251.28697579e0 * pow(
                     tan(pi() / 4 - phi / 2) / pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2),
                     0.9007900864044116e0) AS rho,
                 0.9007900864044116e0 * radians((longitude + 91 + 52 / 60 + 540) % 360 - 180) AS theta
          FROM {points}))"""


AREAS = f"""(
    SELECT area_id, dataset, region_code, geo_level,
           {nan_to_null('v_ca21_1')} AS population_2021, {nan_to_null('v_ca21_6')} AS pop_density_sqkm,
           {nan_to_null('v_ca21_560')} AS median_income, {nan_to_null('v_ca21_89')} AS age_20_24,
           {nan_to_null('v_ca21_107')} AS age_25_29, {nan_to_null('v_ca21_125')} AS age_30_34,
           {nan_to_null('v_ca21_143')} AS age_35_39
    FROM census_areas)"""

CURRENT_AREAS = f"(SELECT * FROM {AREAS} WHERE dataset = 'CA21' AND geo_level = 'DA')"

VERTICES = """(
    WITH shapes AS (SELECT area_id, try_cast(geojson AS JSON) AS shape FROM census_areas),
    typed AS (
        SELECT area_id, CASE shape ->> 'type' WHEN 'Polygon' THEN [try_cast(shape -> 'coordinates' AS DOUBLE[][][])]
                        WHEN 'MultiPolygon' THEN try_cast(shape -> 'coordinates' AS DOUBLE[][][][]) END AS parts
        FROM shapes),
    polygons AS (SELECT area_id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part FROM typed),
    rings AS (SELECT area_id, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring FROM polygons),
    points AS (
        SELECT area_id, part_no, ring_no, generate_subscripts(ring, 1) AS place, unnest(ring) AS point FROM rings)
    SELECT area_id, part_no, ring_no, place, point[1] AS longitude, point[2] AS latitude FROM points)"""

CENTROIDS = f"""(
    WITH shifted AS (
        SELECT *, min(x) OVER whole AS x0, min(y) OVER whole AS y0, x - x0 AS u, y - y0 AS v
        FROM {project_points(VERTICES)} WINDOW whole AS (PARTITION BY area_id)),
    edges AS (
        SELECT *, lead(u) OVER ring AS u2, lead(v) OVER ring AS v2, u * v2 - u2 * v AS cross_product
        FROM shifted WINDOW ring AS (PARTITION BY area_id, part_no, ring_no ORDER BY place)),
    ring_sums AS (
        SELECT area_id, x0, y0, if(ring_no = 1, 1, -1) * sign(sum(cross_product)) AS adds, sum(cross_product) AS twice,
               sum((u + u2) * cross_product) AS mu, sum((v + v2) * cross_product) AS mv
        FROM edges GROUP BY area_id, x0, y0, part_no, ring_no)
    SELECT area_id, x0 + sum(adds * mu) / (3 * sum(adds * twice)) AS x,
           y0 + sum(adds * mv) / (3 * sum(adds * twice)) AS y, sum(adds * twice) / 2e6 AS area_sqkm
    FROM ring_sums GROUP BY area_id, x0, y0 HAVING sum(adds * twice) > 2e-4)"""

CENTRED_AREAS = f"""(
    SELECT *, coalesce(population_2021, 0) AS people FROM {CURRENT_AREAS} JOIN {CENTROIDS} USING (area_id))"""

# Aggregate expressions over census areas.
INCOME = "avg(median_income)"
DENSITY = """(sum(population_2021) FILTER (pop_density_sqkm > 0)
    / nullif(sum(population_2021 / pop_density_sqkm) FILTER (pop_density_sqkm > 0), 0))"""
AGE_SHARE = "(sum(age_20_24 + age_25_29 + age_30_34 + age_35_39) / nullif(sum(population_2021), 0) * 100)"
ROUNDED_FEATURES = f"""
    round_even({INCOME} * 100, 0) / 100 AS median_income, round_even({DENSITY} * 100, 0) / 100 AS pop_density_sqkm,
    round_even({AGE_SHARE} * 100, 0) / 100 AS pct_age_20_39"""


def catchment_links(points: str, key: str, radius_m: int = 1000) -> str:
    """Build a subquery joining ``points`` to their catchment areas, with ``key``, area columns and ``distance_m``."""
    return f"""(
    SELECT {key}, b.*, {PLANAR_METRES} AS distance_m
    FROM {project_points(points)} a JOIN {CENTRED_AREAS} b ON {PLANAR_METRES} <= {radius_m})"""
