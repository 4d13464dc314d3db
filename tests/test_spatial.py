"""Test spatial operators against hand-computed examples and brute-force references."""

from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from cornerlot.operators import income, polygons, selection
from cornerlot.operators.catchments import areas_within_radius
from cornerlot.operators.cleaning import InputError
from cornerlot.operators.clusters import cluster_transit_hubs
from cornerlot.operators.competition import count_competitors, nearest_competitors
from cornerlot.operators.components import connected_components
from cornerlot.operators.enrichment import competition_features
from cornerlot.operators.income import fill_suppressed_income
from cornerlot.operators.saturation import estimate_market_saturation
from cornerlot.operators.selection import build_spaced_shortlist
from cornerlot.operators.spaces import CENSUS_PLANE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.operators.transit import compute_transit_access
from cornerlot.queries import candidates, census, competition, shared_sql
from cornerlot.queries.inputs import load_current_areas
from cornerlot.sources.census import census_areas
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.made_up import frame, haversine_matrix, polygon, rectangle

POINTS_SCHEMA = "store_id BIGINT, latitude DOUBLE, longitude DOUBLE"
STOPS_SCHEMA = "latitude DOUBLE, longitude DOUBLE"


def create_points_df(spark, points, schema=POINTS_SCHEMA):
    return frame(
        spark,
        schema,
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )


def generate_edge_case_points(count, spread_degrees):
    """Generate random points around both poles, the antimeridian and (0, 0)."""
    rng = np.random.default_rng(5)
    polar = np.column_stack(
        [90 - rng.uniform(0, spread_degrees, count), rng.uniform(-180, 180, count)]
    )
    near_zero = rng.uniform(-spread_degrees, spread_degrees, (count, 2))
    antimeridian = np.column_stack(
        [near_zero[:, 0] + 65, (near_zero[:, 1] + 360) % 360 - 180]
    )
    return np.concatenate([polar, -polar, near_zero, antimeridian])


def test_competition_features_match_known_values(spark):
    stores = frame(
        spark,
        POINTS_SCHEMA,
        [
            (n, lat, -123.1)
            for n, lat in enumerate([49.25, 49.25, 49.254, 49.259, 50.25, None])
        ],
    )
    enriched = competition_features(
        stores, frame(spark, STOPS_SCHEMA, [(49.251, -123.1), (49.35, -123.1)])
    )
    expected = [
        (0, 2, 111.19),
        (1, 2, 111.19),
        (2, 2, 333.58),
        (3, 0, 889.56),
        (4, 0, 100_075.43),
    ]
    assert_same_rows(enriched.drop("latitude", "longitude"), expected, tolerance=0.005)


def test_competition_keeps_duplicate_rows_without_key_and_overwrites_existing_features(
    spark,
):
    stores = frame(
        spark,
        f"{STOPS_SCHEMA}, competitor_count_500m STRING, `a.b` INT, x INT",
        [(1.0, 1.0, "old", 7, 8)] * 3,
    )
    enriched = competition_features(stores, frame(spark, STOPS_SCHEMA, [(1.0, 1.0)]))
    assert enriched.columns[2:] == [
        "a.b",
        "x",
        "competitor_count_500m",
        "nearest_transit_distance_m",
    ]
    assert_same_rows(enriched, [(1, 1, 7, 8, 2, 0)] * 3)


@pytest.mark.parametrize("lacking", ["store", "stop"])
def test_competition_requires_stores_and_stops_with_coordinates(spark, lacking):
    input_dfs = [
        frame(spark, STOPS_SCHEMA, [(None if kind == lacking else 1.0, 1.0)])
        for kind in ("store", "stop")
    ]
    with pytest.raises(InputError, match=f"no {lacking} has"):
        competition_features(*input_dfs)


def test_competitor_counts_at_poles_and_antimeridian(spark, any_limits):
    points = generate_edge_case_points(150, 0.02)
    distances_m = haversine_matrix(points, points)
    counts = count_competitors(
        create_points_df(spark, points), {"close": 120, "far": 500}
    ).select("store_id", "close", "far")
    assert_same_rows(
        counts,
        [
            (n, int((row <= 120).sum()) - 1, int((row <= 500).sum()) - 1)
            for n, row in enumerate(distances_m)
        ],
    )


def test_competitor_counts_support_intercontinental_radius(spark):
    points = generate_edge_case_points(20, 25)
    counts = count_competitors(
        create_points_df(spark, points), {"n": 9_000_000}
    ).select("store_id", "n")
    assert_same_rows(
        counts,
        enumerate(
            ((haversine_matrix(points, points) <= 9_000_000).sum(axis=1) - 1).tolist()
        ),
    )


def test_nearest_competitors_with_fewer_stores_than_requested_neighbours(spark):
    actual = nearest_competitors(
        create_points_df(spark, np.array([[0.0, 0], [0, 1], [0, -1]]))
    ).drop("distance_m")
    assert_same_rows(
        actual, [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    )


def test_catchments_use_planar_not_haversine_distance(spark):
    # The first centroid is 998.75 m away by haversine but 1,000.83 m away in projected coordinates.
    geometries = [
        polygon(rectangle(lon - 1e-4, 49.2499, lon + 1e-4, 49.2501))
        for lon in (-123.08624, -123.0863)
    ]
    raw_areas = frame(
        spark,
        "census_areas",
        [
            (n, "CA21", "r", "DA", geometry, *[1.0] * 7)
            for n, geometry in enumerate(geometries)
        ],
    )
    links = areas_within_radius(
        frame(spark, POINTS_SCHEMA, [(9, 49.25, -123.1)]), census_areas(raw_areas)
    )
    assert_same_rows(links.drop("distance_m"), [(9, 1)])


def test_transit_access_supports_more_than_64_agencies(spark, any_limits):
    stops = spark.range(300).selectExpr(
        "id AS stop_id",
        "string(id % 150) AS agency",
        "0D AS latitude",
        "id div 2 * 4e-5 AS longitude",
    )
    access = compute_transit_access(
        frame(spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, 0.0, -0.007)]), stops
    ).drop("distance_m")
    assert_same_rows(access, [(1, 0, 90, 150, 150), (2, 0, 0, 5, 10)])


def test_saturation_estimate_is_within_tolerance(spark, any_limits):
    points = np.concatenate(
        [
            generate_edge_case_points(400, 0.09),
            np.zeros((50, 2)),
            [[20, 180], [20, -180]],
        ]
    )
    distances_m = haversine_matrix(points, points)
    ids, estimates = np.array(
        sorted(
            collect_rows(estimate_market_saturation(create_points_df(spark, points)))
        )
    ).T
    assert ids.tolist() == list(range(len(points)))
    assert ((distances_m <= 4750).sum(axis=1) - 1 <= estimates).all()
    assert (estimates <= (distances_m <= 5250).sum(axis=1) - 1).all()


def test_approx_nearest_transit_is_within_tolerance(spark, town):
    pairs_sql = f"SELECT store_id, stop_id, {shared_sql.HAVERSINE_METRES} FROM {shared_sql.LOCATED_STORES} a, {shared_sql.STOPS} b"
    distances_m = defaultdict(dict)
    for store_id, stop_id, distance in query_duckdb(town, pairs_sql):
        distances_m[store_id][stop_id] = distance
    actual = collect_rows(competition.approx_nearest_transit(spark, town))
    assert sorted(store_id for store_id, *_ in actual) == sorted(distances_m)
    for store_id, stop_id, distance in actual:
        assert distance == pytest.approx(distances_m[store_id][stop_id])
        assert distance <= min(distances_m[store_id].values()) + 24


def test_connected_components_of_shuffled_path_and_star_graphs(spark, any_limits):
    path = np.random.default_rng(2).permutation(400).tolist()
    edges = [(a, b, block) for block, (a, b) in enumerate(zip(path, path[1:]))] + [
        (999, n, 0) for n in range(500, 700)
    ]
    roots = connected_components(
        frame(spark, "node BIGINT, other BIGINT, block BIGINT", edges)
    ).frame
    assert_same_rows(
        roots,
        [
            *[(node, 0) for node in path],
            *[(node, 500) for node in (999, *range(500, 700))],
        ],
    )


def test_dense_clusters_merge_only_when_a_stop_pair_is_within_range(
    spark, tight_limits
):
    rng = np.random.default_rng(8)
    points = (
        rng.uniform(0, 0.008, (40, 1, 2)) + rng.uniform(0, 0.0002, (40, 15, 2))
    ).reshape(-1, 2) + 50
    adjacency = haversine_matrix(points, points) <= 75
    labels = np.arange(len(points))
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    stops = create_points_df(
        spark, points, POINTS_SCHEMA.replace("store_id", "stop_id")
    ).selectExpr("*", "'Bus' AS agency")
    assert 5 < len(set(labels)) < 35
    assert_same_rows(
        cluster_transit_hubs(stops).select("hub_id", "stop_count"),
        Counter(labels.tolist()).items(),
    )


def test_long_chain_of_stops_forms_single_hub(spark):
    stops = spark.range(30_000).selectExpr(
        "id AS stop_id", "'Bus' AS agency", "0D AS latitude", "id * 6e-4 AS longitude"
    )
    assert_same_rows(cluster_transit_hubs(stops), [(0, 0, 0, 30_000, 1)])


def reference_shortlist(rows):
    """The shortlist of rows (id, residents, latitude, longitude), made one candidate at a time."""
    rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    points = np.array([row[2:] for row in rows])
    is_close = haversine_matrix(points, points) <= 500
    accepted = []
    results = []
    for i, (candidate_id, residents, *_) in enumerate(rows):
        blocker_id = next((rows[j][0] for j in accepted if is_close[i, j]), None)
        if blocker_id is None:
            accepted.append(i)
        results.append((candidate_id, residents, blocker_id is None, blocker_id))
    return results


@pytest.mark.parametrize("tables", ["town", "data_dir"])
def test_shortlist_matches_sequential_greedy_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    links_sql = shared_sql.catchment_links(shared_sql.CANDIDATES, "candidate_id")
    residents_sql = f"""SELECT candidate_id, coalesce(sum(people), 0), latitude, longitude
                 FROM {shared_sql.CANDIDATES} LEFT JOIN {links_sql} USING (candidate_id) GROUP BY ALL"""
    assert_same_rows(
        candidates.spaced_shortlist(spark, input_dir),
        reference_shortlist(query_duckdb(input_dir, residents_sql)),
    )


def test_shortlist_handles_long_chain_and_dense_cluster(spark, town):
    chain_points = np.column_stack([np.full(300, 10.0), np.arange(300) * 0.003])
    points = np.concatenate(
        [chain_points, np.random.default_rng(3).uniform(20, 20.015, (2500, 2))]
    )
    sites = create_points_df(
        spark, points, POINTS_SCHEMA.replace("store_id", "candidate_id")
    )
    expected = reference_shortlist(
        [
            (candidate_id, 0.0, *point)
            for candidate_id, point in enumerate(points.tolist())
        ]
    )
    assert_same_rows(
        build_spaced_shortlist(sites, load_current_areas(spark, town)), expected
    )


@pytest.mark.parametrize("tables", ["town", "data_dir"])
def test_suppressed_income_is_imputed_iteratively_from_neighbours(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    incomes = dict(
        query_duckdb(
            input_dir, f"SELECT area_id, median_income FROM {shared_sql.CURRENT_AREAS}"
        )
    )
    adjacency_sql = f"""SELECT a.area_id, list(DISTINCT b.area_id)
                   FROM {shared_sql.VERTICES} a JOIN {shared_sql.VERTICES} b USING (latitude, longitude) GROUP BY ALL"""
    neighbours = dict(query_duckdb(input_dir, adjacency_sql))
    known = {
        area: (income, 0) for area, income in incomes.items() if income is not None
    }
    for step in range(1, len(incomes)):
        neighbour_incomes = {
            area: [known[n][0] for n in neighbours.get(area, []) if n in known]
            for area in incomes.keys() - known
        }
        if not (
            imputed := {
                area: (float(np.mean(values)), step)
                for area, values in neighbour_incomes.items()
                if values
            }
        ):
            break
        known |= imputed
    assert step > 3
    expected = [(area, *known.get(area, (None, None))) for area in incomes]
    assert_same_rows(census.fill_suppressed_income(spark, input_dir), expected)


def test_income_imputation_propagates_along_long_chain_of_areas(spark):
    area_rows = [
        (n, polygon(rectangle(n, 50, n + 1, 51)), {0: 10.0, 60: 30.0}.get(n))
        for n in range(61)
    ]
    imputed = fill_suppressed_income(
        frame(spark, "area_id INT, geojson STRING, median_income DOUBLE", area_rows)
    )
    assert_same_rows(
        imputed,
        [(n, 20 + 10 * np.sign(n - 30).item(), min(n, 60 - n)) for n in range(61)],
    )


def test_residents_in_circle_match_scanline_integration(spark, town, any_limits):
    vertices_sql = shared_sql.project_points(shared_sql.VERTICES)
    rings_sql = f"""SELECT people / area_sqkm / 1e6 * if(ring_no = 1, 1, -1), list([c.x, c.y] ORDER BY place)
                FROM {vertices_sql} c JOIN {shared_sql.CENTRED_AREAS} USING (area_id)
                GROUP BY area_id, part_no, ring_no, people, area_sqkm"""
    weighted_rings = [
        (density, np.array(ring)) for density, ring in query_duckdb(town, rings_sql)
    ]
    sites = query_duckdb(
        town,
        f"SELECT candidate_id, x, y FROM {shared_sql.project_points(shared_sql.CANDIDATES)}",
    )
    actual = dict(collect_rows(candidates.overlap_weighted_population(spark, town)))
    assert actual.keys() == {candidate_id for candidate_id, *_ in sites}
    assert actual[999] == 0

    # Approximate each ring's overlap with the circle by summing intersection lengths on scanlines 1 m apart.
    scanlines = np.arange(-999.5, 1000)[:, None]
    half_chords = np.sqrt(1000**2 - scanlines**2)
    for candidate_id, *centre in sorted(sites)[::6]:
        expected = 0.0
        for density, ring in weighted_rings:
            (x1, y1), (x2, y2) = (ring[:-1] - centre).T, (ring[1:] - centre).T
            crossing_x = x1 + (x2 - x1) * (scanlines - y1) / np.where(
                y1 == y2, 1, y2 - y1
            )
            direction = (y2 > scanlines).astype(int) - (y1 > scanlines)
            expected += density * abs(
                (direction * crossing_x.clip(-half_chords, half_chords)).sum()
            )
        assert actual[candidate_id] == pytest.approx(expected, rel=1e-4, abs=0.05)


def test_point_in_polygon_join_scales_near_linearly_with_overlapping_polygons(spark):
    def count_joined_rows(count):
        rng = np.random.default_rng(count)
        origins = rng.uniform(0, 0.004, (count, 2))
        points = rng.uniform(0, 0.024, (count, 2))
        triangle = [[-123, 49], [-122.98, 49], [-123, 49.02], [-123, 49]]
        geometries = [polygon((origin + triangle).tolist()) for origin in origins]
        areas = frame(spark, "area_id BIGINT, geojson STRING", enumerate(geometries))
        stores = frame(
            spark,
            POINTS_SCHEMA,
            [(n, 49 + y, x - 123) for n, (x, y) in enumerate(points.tolist())],
        )
        if count < 1000:
            offsets = points[:, None] - origins
            is_inside = (offsets >= 0).all(axis=2) & (offsets.sum(axis=2) <= 0.02)
            expected = [
                (n, int(row.argmax()) if row.any() else None)
                for n, row in enumerate(is_inside)
            ]
            assert_same_rows(
                polygons.assign_containing_area(stores, areas).select(
                    "store_id", "area_id"
                ),
                expected,
            )
        return polygons.join_candidate_slabs(
            stores, polygons.build_slab_index(areas, ["area_id"])
        ).count()

    small_count = count_joined_rows(400)
    large_count = count_joined_rows(1600)
    assert large_count < 8 * small_count and large_count < 1600**2 / 20


def test_large_ring_is_not_exploded_per_site(spark):
    angles = np.linspace(0, 2 * np.pi, 5001)
    ring = np.column_stack(
        [-123 + 0.15 * np.cos(angles), 49 + 0.1 * np.sin(angles)]
    ).tolist()
    areas = frame(
        spark,
        "area_id BIGINT, geojson STRING, population_2021 DOUBLE",
        [(1, polygon(ring), 1e6)],
    )
    sites = frame(
        spark,
        POINTS_SCHEMA,
        [(-1, 49, -123), *[(n, *ring[n][::-1]) for n in range(0, 5000, 250)]],
    )
    assert (
        polygons.join_circles_to_edges(
            CENSUS_PLANE.place(sites), polygons.build_fan_index(areas, 1000), 1000
        ).count()
        < 21 * 400
    )
    residents = dict(
        polygons.residents_in_circle(sites, areas)
        .select("store_id", "residents")
        .collect()
    )
    full_circle_residents = residents.pop(-1)
    assert full_circle_residents == pytest.approx(1e6 / (10.976 * 11.121), rel=1e-3)
    assert all(
        0.485 < boundary_residents / full_circle_residents < 0.495
        for boundary_residents in residents.values()
    )


def test_residents_in_circle_scales_linearly_within_tolerance_for_dense_sites_and_areas(
    spark,
):
    def create_dense_inputs(count):
        offsets = list(
            enumerate((np.random.default_rng(count).random((count, 2)) / 1000).tolist())
        )
        area_rows = [
            (n, polygon(rectangle(-122.99 + x, 49 + y, -122.98 + x, 49.004 + y)), 50.0)
            for n, (x, y) in offsets
        ]
        site_rows = [(n, 49 + y, -123 + x) for n, (x, y) in offsets]
        sites = frame(spark, "id BIGINT, latitude DOUBLE, longitude DOUBLE", site_rows)
        return sites, frame(
            spark, "area_id BIGINT, geojson STRING, population_2021 DOUBLE", area_rows
        )

    def count_joined_rows(sites, areas):
        centres = (
            polygons.assign_circle_centres(UniqueLocations(sites), 24)
            .select("x", "y")
            .distinct()
        )
        return polygons.join_circles_to_edges(
            centres, polygons.build_fan_index(areas, 1000), 1000
        ).count()

    def compute_residents(*circle_args):
        result = polygons.residents_in_circle(
            *create_dense_inputs(200), *circle_args
        ).select("id", "residents")
        return np.array(sorted(collect_rows(result)))[:, 1]

    assert count_joined_rows(*create_dense_inputs(1600)) < 5 * count_joined_rows(
        *create_dense_inputs(400)
    )
    estimates = compute_residents()
    assert (
        len(estimates) == 200
        and (
            (compute_residents(976, 1e-6) < estimates)
            & (estimates < compute_residents(1024, 1e-6))
        ).all()
    )


def test_shortlist_pass_count_grows_slowly_with_chain_length(spark, monkeypatch):
    original_sweep = selection._sweep_blocks
    sweep_spies = {}
    unpopulated_areas = frame(
        spark, "area_id BIGINT, geojson STRING, population_2021 DOUBLE", [(1, None, 0)]
    )
    for count in (300, 1200):
        monkeypatch.setattr(
            selection,
            "_sweep_blocks",
            sweep_spies.setdefault(count, Mock(wraps=original_sweep)),
        )
        sites = spark.range(count).selectExpr(
            "id AS candidate_id", "49 + id * 0.003D AS latitude", "-123D AS longitude"
        )
        assert (
            build_spaced_shortlist(sites, unpopulated_areas)
            .filter("accepted = (candidate_id % 2 = 0)")
            .count()
            == count
        )
    assert sweep_spies[1200].call_count <= sweep_spies[300].call_count + 2


def test_distinct_areas_sharing_high_degree_vertex_are_not_paired(spark):
    area_hubs = spark.range(3000).selectExpr("array(0L, id + 1, id + 2) AS hubs")
    assert income._class_pairs(area_hubs).count() == 3000
