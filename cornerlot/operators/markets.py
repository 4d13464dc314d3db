"""Market summaries by region, grid cell, neighbourhood and brand, and store location validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.demographics import RESIDENTS_EXPR
from cornerlot.functions.geodesy import haversine
from cornerlot.functions.values import (
    normalise_brand,
    double_literal,
    is_located,
    null_if_nan,
)
from cornerlot.operators.catchments import CATCHMENT_RADIUS_M, project_centroids
from cornerlot.operators.cleaning import (
    drop_missing_coordinates,
    fill_category,
    with_empty_fallback,
)
from cornerlot.operators.nearest import NearestSearch
from cornerlot.operators.ordering import exact_medians
from cornerlot.operators.partitioning import lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.spaces import CENSUS_PLANE
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.operators.transit import SHORT_WALK_M, filter_located_stops
from cornerlot.session import run_concurrently
from cornerlot.storage import Checkpoint, checkpoint


def underserved_areas(
    stores: DataFrame,
    areas: DataFrame,
    top_n: int = 10,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Return each region's ``top_n`` areas by residents per store within ``radius_m``, assuming one more store opens."""
    plane, spark = CENSUS_PLANE, stores.sparkSession
    store_locations, centroids = run_concurrently(
        spark,
        lambda: UniqueLocations(stores),
        lambda: checkpoint(
            project_centroids(areas, "region_code", RESIDENTS_EXPR)
        ).frame,
    )
    population_points = checkpoint(
        centroids.groupBy("x", "y").agg(F.expr("sum(residents) AS residents"))
    )
    # Union residents and stores into one target table so that a single join aggregates both.
    store_points = plane.place(store_locations.frame).selectExpr(
        "x", "y", "0D AS residents", "weight AS store_count"
    )
    targets = Checkpoint(
        store_points.union(population_points.frame.selectExpr("*", "0L")),
        store_locations.count + population_points.rows,
    )
    search = RadiusSearch(
        targets, plane, [radius_m], {"residents": "sum", "store_count": "sum"}
    )
    nearby_totals = search.totals(population_points, ["x", "y"])
    rank_expr = "row_number() OVER (PARTITION BY region_code ORDER BY residents_per_store DESC, area_id)"
    return (
        lookup_join(centroids.drop("residents"), nearby_totals, ["x", "y"], "inner")
        .selectExpr("*", "residents / (store_count + 1) AS residents_per_store")
        .selectExpr("*", f"{rank_expr} AS rank_no")
        .filter(f"rank_no <= {top_n}")
        .select(
            "region_code",
            "rank_no",
            "area_id",
            "residents",
            "store_count",
            "residents_per_store",
        )
    )


def transit_coverage(
    areas: DataFrame, stops: DataFrame, walk_m: float = SHORT_WALK_M
) -> DataFrame:
    """Return each region's population within ``walk_m`` planar metres of a stop, and the population-weighted mean distance."""
    plane = CENSUS_PLANE
    keys = ["region_code", "x", "y"]
    centroids = project_centroids(areas, "region_code", RESIDENTS_EXPR)
    population_points, search = run_concurrently(
        areas.sparkSession,
        lambda: checkpoint(
            centroids.groupBy(*keys).agg(F.expr("sum(residents) AS residents"))
        ),
        lambda: NearestSearch(
            UniqueLocations(filter_located_stops(stops)).on(plane), plane
        ),
    )
    coverage = (
        search.search(population_points, keys)
        .groupBy("region_code")
        .agg(
            F.expr(
                f"sum(if(distance <= {double_literal(walk_m)}, residents, 0)) AS covered"
            ),
            F.expr(
                "try_divide(sum(distance * residents), sum(residents)) AS mean_distance_m"
            ),
        )
    )
    regions = population_points.frame.groupBy("region_code").agg(
        F.expr("sum(residents) AS population")
    )
    return regions.join(coverage, "region_code", "left").selectExpr(
        "region_code",
        "population",
        "coalesce(covered, 0D) AS covered_population",
        "try_divide(100 * covered_population, population) AS pct_covered",
        "mean_distance_m",
    )


def market_grid(
    stores: DataFrame, stops: DataFrame, areas: DataFrame, cell_m: float = 1000
) -> DataFrame:
    """Aggregate store, success and stop location counts, mean rating and population for each non-empty grid cell."""
    plane = CENSUS_PLANE
    store_points = plane.place(drop_missing_coordinates(stores)).selectExpr(
        "x",
        "y",
        "true AS is_store",
        "target_is_successful",
        f"{null_if_nan('target_rating')} AS rating",
    )
    stop_points = plane.place(filter_located_stops(stops).distinct()).selectExpr(
        "x", "y", "true AS is_stop"
    )
    population_points = project_centroids(areas, "population_2021")
    points = store_points.unionByName(
        stop_points, allowMissingColumns=True
    ).unionByName(population_points, allowMissingColumns=True)
    cell_exprs = [
        F.expr(f"floor({axis} / {double_literal(cell_m)}) AS cell_{axis}")
        for axis in plane.axes
    ]
    return points.groupBy(*cell_exprs).agg(
        F.expr("count(is_store) AS store_count"),
        F.expr("count_if(target_is_successful = 1) AS successful_count"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("count(is_stop) AS stop_count"),
        F.expr("sum(population_2021) AS population"),
    )


def success_rollup(stores: DataFrame) -> DataFrame:
    """Roll up ratings and success rates at each ``grain``: neighbourhood within city, city, and all."""
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'city' ELSE 'all' END AS grain"
    rollup = (
        fill_category(stores, "neighbourhood_name")
        .rollup("city", "neighbourhood_name")
        .agg(
            F.expr(grain_expr),
            F.expr("count(*) AS store_count"),
            F.expr(f"count({null_if_nan('target_rating')}) AS rated_count"),
            F.expr(f"avg({null_if_nan('target_rating')}) AS mean_rating"),
            F.expr("count_if(target_is_successful = 1) / count(*) AS success_rate"),
        )
    )
    result = with_empty_fallback(
        rollup, stores, "'all' AS grain", "0L AS store_count", "0L AS rated_count"
    )
    return result.selectExpr("grain", "* EXCEPT (grain)")


def largest_chains(stores: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the brands with at least ``min_share`` of all branded stores, and their ``outlets`` counts.

    Most names occur once, so shuffling them all is wasteful. A frequent-items sketch finds every brand
    that could qualify (at most ``2 / min_share``). These candidates are broadcast and counted in a second scan.
    """
    brands = stores.selectExpr(f"{normalise_brand('store_name')} AS brand").filter(
        "brand IS NOT NULL"
    )
    candidates = brands.freqItems(["brand"], support=min_share / 2).selectExpr(
        "explode(brand_freqItems) AS suspect"
    )
    counts = checkpoint(
        brands.join(F.broadcast(candidates), F.expr("brand = suspect"), "left")
        .groupBy("suspect")
        .count(),
        stores="coalesce(sum(count), 0)",
    )
    chains = counts.frame.filter(
        f"suspect IS NOT NULL AND count >= {double_literal(min_share * counts.measured['stores'] - 1e-9)}"
    )
    return chains.selectExpr("suspect AS brand", "count AS outlets")


def find_location_outliers(
    stores: DataFrame, min_distance_m: float = 10_000, median_multiplier: float = 10
) -> DataFrame:
    """Return stores whose coordinates are ``missing``, ``zero``, or ``far`` from their city's median centre.

    ``far`` means beyond both ``min_distance_m`` and ``median_multiplier`` times the city's median distance to that centre.
    """
    stores = stores.select("store_id", "city", *COORDINATES)
    located = drop_missing_coordinates(stores)
    centres = checkpoint(exact_medians(located, ["city"], COORDINATES))
    distances = lookup_join(
        located, centres.frame, ["city"], lookup_rows=centres.rows
    ).selectExpr(
        *stores.columns,
        f"{haversine('latitude', 'longitude', 'median_latitude', 'median_longitude')} AS distance_m",
    )
    median_distances = checkpoint(exact_medians(distances, ["city"], ["distance_m"]))
    problem_expr = (
        "CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero'"
        f" WHEN distance_m > greatest({double_literal(min_distance_m)}, {double_literal(median_multiplier)} * median_distance_m) THEN 'far'"
        " END AS problem"
    )
    with_medians = lookup_join(
        distances, median_distances.frame, ["city"], lookup_rows=median_distances.rows
    )
    missing = stores.filter(f"NOT ({is_located()})").selectExpr(
        "store_id", "city", "'missing'", "double(NULL)"
    )
    return (
        with_medians.selectExpr("store_id", "city", problem_expr, "distance_m")
        .filter("problem IS NOT NULL")
        .union(missing)
    )
