"""Catchment demographics. A catchment is the set of census areas whose centroid is within a planar radius.

Areas are included in full or not at all. ``areas`` must have the standard measure columns and ``geojson``,
and may have a precomputed ``centroid`` on the census plane.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.demographics import (
    AREA_SUM_EXPRS,
    DEMOGRAPHIC_FEATURES,
    DEMOGRAPHIC_EXPRS,
    RESIDENTS_EXPR,
)
from cornerlot.functions.values import is_located, round_half_even
from cornerlot.operators.cleaning import store_points
from cornerlot.operators.radius import RadiusSearch, join_within_radius
from cornerlot.operators.shapes import with_centroids
from cornerlot.operators.spaces import CENSUS_PLANE, Plane
from cornerlot.operators.spots import UniqueLocations
from cornerlot.session import run_concurrently
from cornerlot.storage import checkpoint

CATCHMENT_RADIUS_M = 1000


def project_points(points: DataFrame, plane: Plane = CENSUS_PLANE) -> DataFrame:
    """Add projected ``x`` and ``y`` in metres. Both are NULL if either coordinate is missing."""
    position = plane.position("latitude", "longitude")
    return points.withColumns(
        {
            a: F.expr(f"if({is_located()}, {sql}, NULL)")
            for a, sql in zip(plane.axes, position)
        }
    )


def project_centroids(
    areas: DataFrame, *extra_exprs: str, plane: Plane = CENSUS_PLANE
) -> DataFrame:
    """Select ``area_id``, ``extra_exprs`` and the centroid's ``x`` and ``y``, dropping areas without a centroid."""
    if "centroid" in areas.columns and plane is CENSUS_PLANE:
        return areas.selectExpr("area_id", *extra_exprs, "centroid.*").filter(
            "x IS NOT NULL"
        )
    projected = with_centroids(
        areas.selectExpr("area_id", "geojson", *extra_exprs), plane
    )
    return projected.filter("x IS NOT NULL").drop("area_sqkm")


def residents_by_centroid(areas: DataFrame) -> DataFrame:
    """Sum ``residents`` per distinct centroid, treating a missing population as 0."""
    return (
        project_centroids(areas, RESIDENTS_EXPR)
        .groupBy("x", "y")
        .agg(F.expr("sum(residents) AS residents"))
    )


def summarise_areas(
    areas: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return ``areas``, any ``extra_aggs``, ``population`` and the three unrounded demographic features per group."""
    sum_exprs = [f"sum({term}) AS {name}" for name, term in AREA_SUM_EXPRS.items()]
    sums = areas.groupBy(*group_cols).agg(*map(F.expr, [*sum_exprs, *extra_aggs]))
    extra_cols = [
        name
        for name in sums.columns
        if name not in AREA_SUM_EXPRS and name not in group_cols
    ]
    return sums.selectExpr(
        *group_cols,
        "areas",
        *extra_cols,
        *[f"{sql} AS {name}" for name, sql in DEMOGRAPHIC_EXPRS.items()],
    )


class Catchments:
    """Computes demographic features from ``areas`` for arbitrary locations, at one or more radii."""

    def __init__(
        self,
        areas: DataFrame,
        radii: Sequence[int] = (CATCHMENT_RADIUS_M,),
        plane: Plane = CENSUS_PLANE,
    ):
        self._radii, self._plane = radii, plane
        centroids = project_centroids(
            areas,
            *[f"{term} AS {name}" for name, term in AREA_SUM_EXPRS.items()],
            plane=plane,
        )
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in AREA_SUM_EXPRS
        ]
        points = checkpoint(centroids.groupBy(*plane.axes).agg(*sum_exprs))
        self.search = RadiusSearch(
            points, plane, radii, dict.fromkeys(AREA_SUM_EXPRS, "sum")
        )

    def demographics(self, locations: UniqueLocations) -> DataFrame:
        """Return the three demographic features at the largest radius, rounded to two decimal places.

        Locations with no area in range are omitted.
        """
        sums = self.search.totals(locations.on(self._plane), locations.keys)
        return sums.selectExpr(*locations.keys, *_rounded_features())

    def sums_by_radius(self, locations: UniqueLocations) -> DataFrame:
        """Return one ``within_<radius>`` struct of sums per radius for each location with an area in range."""
        per_ring = self.search.neighbours(
            locations.on(self._plane), locations.keys
        ).groupBy(*locations.keys, "ring")
        sums = per_ring.agg(
            *[F.expr(f"sum(near_{name}) AS {name}") for name in AREA_SUM_EXPRS]
        )

        def build_sums_expr(radius: int) -> str:
            fields = [
                f"sum(if(ring <= {radius}, {name}, 0)) AS {name}"
                for name in AREA_SUM_EXPRS
            ]
            return f"struct({', '.join(fields)}) AS within_{radius}"

        return sums.groupBy(*locations.keys).agg(
            *[F.expr(build_sums_expr(radius)) for radius in self._radii]
        )


def radius_sweep(
    stores: DataFrame, areas: DataFrame, radii: Sequence[int] = (500, 1000, 2000)
) -> DataFrame:
    """Return the area count, population and demographic features for each geolocated store and radius."""
    stores = store_points(stores)
    locations, catchments = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: Catchments(areas, radii),
    )
    stack_args = ", ".join(f"{radius}, within_{radius}" for radius in radii)
    metric_exprs = [
        "coalesce(areas, 0) AS areas",
        f"{DEMOGRAPHIC_EXPRS['population']} AS population",
        *_rounded_features(),
    ]
    return (
        locations.attach(stores, catchments.sums_by_radius(locations))
        .selectExpr(
            "store_id", f"stack({len(radii)}, {stack_args}) AS (radius_m, sums)"
        )
        .select("store_id", "radius_m", "sums.*")
        .selectExpr("store_id", "radius_m", *metric_exprs)
    )


def areas_within_radius(
    stores: DataFrame, areas: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Return a link table ``(store_id, area_id, distance_m)`` mapping each store to the areas in its catchment."""
    probes, centroids = run_concurrently(
        stores.sparkSession,
        lambda: checkpoint(
            CENSUS_PLANE.place(store_points(stores)).select("store_id", "x", "y")
        ),
        lambda: checkpoint(project_centroids(areas)),
    )
    links = join_within_radius(
        probes, centroids, CENSUS_PLANE, radius_m, ["store_id"], crowded_targets=True
    )
    return links.selectExpr(
        "store_id", "near_area_id AS area_id", "sqrt(gap2) AS distance_m"
    )


def allocate_demand(
    stores: DataFrame, areas: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Return each store's catchment residents, and its share when each area is split evenly among stores in range."""
    stores, plane = store_points(stores), CENSUS_PLANE
    locations, centroids = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: checkpoint(residents_by_centroid(areas)),
    )
    store_search = RadiusSearch(
        locations.on(plane, "weight"), plane, [radius_m], {"weight": "sum"}
    )
    store_counts = store_search.totals(centroids, ["x", "y", "residents"])
    shares = checkpoint(
        store_counts.selectExpr(
            "x", "y", "residents", "residents / weight AS shared_residents"
        )
    )
    demand_search = RadiusSearch(
        shares, plane, [radius_m], {"residents": "sum", "shared_residents": "sum"}
    )
    store_demand = locations.attach(
        stores, demand_search.totals(locations.on(plane), locations.keys)
    )
    return store_demand.select("store_id", "residents", "shared_residents").fillna(0.0)


def _rounded_features() -> list[str]:
    return [
        f"{round_half_even(DEMOGRAPHIC_EXPRS[name])} AS {name}"
        for name in DEMOGRAPHIC_FEATURES
    ]
