"""Transit access features for stores. Stops have ``latitude`` and ``longitude``, or ``stop_lat`` and ``stop_lon``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.operators.cleaning import (
    drop_missing_coordinates,
    keep_first,
    resolve_coordinates,
    store_points,
)
from cornerlot.operators.nearest import NearestSearch
from cornerlot.operators.partitioning import lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.session import run_concurrently
from cornerlot.storage import Checkpoint, checkpoint

TRANSIT_DISTANCE = "nearest_transit_distance_m"
SHORT_WALK_M = 400
LONG_WALK_M = 800

# Search radii are rounded up to powers of four metres, from 256 m to more than the Earth's diameter.
_FINEST_SCALE, _WIDEST_SCALE = 4, 13

_ACCESS_COUNTS = ("stops_400m", "stops_800m", "agencies_800m")


def filter_located_stops(stops: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, ``latitude`` and ``longitude`` from the stops that have both coordinates."""
    return drop_missing_coordinates(resolve_coordinates(stops, extra_columns))


class NearestStopFinder:
    """Computes the haversine distance from any set of locations to the nearest of ``stops``."""

    def __init__(self, stops: DataFrame):
        stop_locations = UniqueLocations(filter_located_stops(stops))
        self.count = stop_locations.count
        self.search = NearestSearch(stop_locations.on(GLOBE), GLOBE)

    def distances(self, locations: UniqueLocations) -> DataFrame:
        """Return the unrounded ``nearest_transit_distance_m`` per location, or no rows if there are no stops."""
        nearest = self.search.search(locations.on(GLOBE), locations.keys)
        return nearest.selectExpr(*locations.keys, f"distance AS {TRANSIT_DISTANCE}")


def with_nearest_transit_distance(stores: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop stores without coordinates and add ``nearest_transit_distance_m``, with no distance limit."""
    stores = drop_missing_coordinates(stores)
    store_locations, finder = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: NearestStopFinder(stops),
    )
    return store_locations.attach(stores, finder.distances(store_locations))


def prefilter_stores_near_stops(stores: DataFrame, stops: DataFrame) -> DataFrame:
    """Return a superset of the stores that have one of ``stops`` within their ``nearest_transit_distance_m``.

    Each store looks up one voxel, sized to its distance, to get the bounding box of the stops in range of that
    voxel. It is kept only if the box is within its distance, so a few stops can filter a large table without a search.
    """
    all_scales_sql = f"explode(sequence({_FINEST_SCALE}, {_WIDEST_SCALE})) AS scale"
    exploded_stops = GLOBE.place(filter_located_stops(stops)).selectExpr(
        "*", all_scales_sql
    )
    for axis in GLOBE.axes:
        corners = F.expr(
            f"explode(array({axis} - pow(4, scale), {axis} + pow(4, scale)))"
        )
        exploded_stops = exploded_stops.withColumn(
            f"stop_{axis}", F.col(axis)
        ).withColumn(axis, corners)
    voxel_sql = f"xxhash64(scale, {', '.join(f'floor({axis} / 2 / pow(4, scale))' for axis in GLOBE.axes)}) AS cube"
    stop_voxels = exploded_stops.selectExpr(
        voxel_sql, *[f"stop_{axis}" for axis in GLOBE.axes]
    )
    scale_sql = f"int(greatest({_FINEST_SCALE}, coalesce(ceil(log(4, {TRANSIT_DISTANCE} + 1)), {_WIDEST_SCALE}))) AS scale"
    store_voxels = (
        GLOBE.place(stores)
        .selectExpr("*", scale_sql)
        .selectExpr(*stores.columns, voxel_sql)
    )

    # Most voxels in range of a stop match no store. Dropping them keeps the lookup table small.
    all_voxels = stop_voxels.unionByName(
        store_voxels.selectExpr("cube", "true AS is_asked"), allowMissingColumns=True
    )
    bound_exprs = [
        F.expr(f"{agg}(stop_{axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in GLOBE.axes
    ]
    bounding_boxes = all_voxels.groupBy("cube").agg(
        F.expr("any(is_asked) AS is_asked"), *bound_exprs
    )
    box_lookup = checkpoint(
        bounding_boxes.filter("is_asked AND min_x IS NOT NULL").drop("is_asked")
    )

    joined_df = GLOBE.place(
        lookup_join(
            store_voxels,
            box_lookup.frame,
            ["cube"],
            "inner",
            lookup_rows=box_lookup.rows,
        )
    )
    squared_distance = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in GLOBE.axes
    )
    is_in_range = f"{TRANSIT_DISTANCE} IS NULL OR nanvl(sqrt({squared_distance}), 0) <= {TRANSIT_DISTANCE} + 1"
    return joined_df.filter(is_in_range).select(*stores.columns)


def compute_distances_as_of(locations: UniqueLocations, stops: DataFrame) -> DataFrame:
    """Compute the distance to the nearest stop added as of each location's ``since`` timestamp key."""
    stop_locations = UniqueLocations(
        filter_located_stops(stops, "added_at"), since="min(unix_micros(added_at))"
    )
    search = NearestSearch(stop_locations.on(GLOBE, "since"), GLOBE, since="since")
    return search.search(locations.on(GLOBE), locations.keys).selectExpr(
        *locations.keys, f"distance AS {TRANSIT_DISTANCE}"
    )


def compute_transit_access(stores: DataFrame, stops: DataFrame) -> DataFrame:
    """Find the nearest stop per ``store_id``, and count the stop locations and agencies within walking distance."""
    spark, stores, stops = (
        stores.sparkSession,
        store_points(stores),
        filter_located_stops(stops, "stop_id", "agency"),
    )
    store_locations, stop_locations = run_concurrently(
        spark,
        lambda: UniqueLocations(stores),
        lambda: UniqueLocations(stops, stop_id="min(stop_id)"),
    )
    feature_dfs = run_concurrently(
        spark,
        lambda: _find_nearest_stop(
            store_locations, stop_locations.on(GLOBE, "stop_id")
        ),
        lambda: _count_walkable_transit(
            store_locations, _build_agency_bitmasks(stops, stop_locations)
        ),
    )
    count_exprs = [f"coalesce({name}, 0) AS {name}" for name in _ACCESS_COUNTS]
    return store_locations.attach(stores, *feature_dfs).selectExpr(
        "store_id", "stop_id", "distance_m", *count_exprs
    )


def find_approx_nearest_stop(
    stores: DataFrame, stops: DataFrame, tolerance_m: float = 24.0
) -> DataFrame:
    """Find a stop per ``store_id`` at most ``tolerance_m`` farther than the nearest, and its exact distance.

    Stops are first downsampled to one per voxel, so that bays, entrances and near-duplicate
    coordinates from overlapping feeds are not searched.
    """
    stores = store_points(stores)
    voxel_sql = f"array({', '.join(GLOBE.cube(tolerance_m))}) AS cube"
    stop_voxels = GLOBE.place(filter_located_stops(stops, "stop_id")).selectExpr(
        "*", voxel_sql
    )
    downsampled_stops = keep_first(stop_voxels, ["cube"], ["stop_id"]).drop("cube")
    store_locations, candidate_stops = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: checkpoint(downsampled_stops),
    )
    return store_locations.attach(
        stores, _find_nearest_stop(store_locations, candidate_stops)
    ).select("store_id", "stop_id", "distance_m")


def _build_agency_bitmasks(
    stops: DataFrame, stop_locations: UniqueLocations
) -> UniqueLocations:
    """Encode each location's agencies as 64-bit masks in ``bits``, and count it once in the ``stops`` column.

    Bitmasks support partial aggregation, whereas a distinct count would need every store-agency pair.
    """
    agencies = checkpoint(
        stops.select("agency")
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS bit")
    )
    agency_masks = lookup_join(
        stops, agencies.frame, ["agency"], "inner", lookup_rows=agencies.rows
    ).selectExpr(
        *COORDINATES,
        "bit div 64 AS word",
        "shiftleft(1L, int(bit % 64)) AS bits",
        "0L AS stops",
    )
    stop_counts = stop_locations.frame.selectExpr(
        *COORDINATES, "0L AS word", "0L AS bits", "1L AS stops"
    )
    return UniqueLocations(
        agency_masks.union(stop_counts),
        by=["word"],
        bits="bit_or(bits)",
        stops="sum(stops)",
    )


def _count_walkable_transit(
    locations: UniqueLocations, agency_masks: UniqueLocations
) -> DataFrame:
    agg_functions = {"stops": "sum", "bits": "bit_or"}
    search = RadiusSearch(
        agency_masks.on(GLOBE, *agg_functions),
        GLOBE,
        [SHORT_WALK_M, LONG_WALK_M],
        agg_functions,
        label="word",
    )
    neighbours = search.neighbours(locations.on(GLOBE), locations.keys)
    counts_by_word = neighbours.groupBy(*locations.keys, "near_word").agg(
        F.expr(f"sum(if(ring <= {SHORT_WALK_M}, near_stops, 0)) AS stops_400m"),
        F.expr("sum(near_stops) AS stops_800m"),
        F.expr("bit_count(bit_or(near_bits)) AS agencies_800m"),
    )
    return counts_by_word.groupBy(*locations.keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _ACCESS_COUNTS]
    )


def _find_nearest_stop(locations: UniqueLocations, stops: Checkpoint) -> DataFrame:
    nearest = NearestSearch(stops, GLOBE, tie_break="stop_id").search(
        locations.on(GLOBE), locations.keys
    )
    return nearest.selectExpr(
        *locations.keys, "near_stop_id AS stop_id", "distance AS distance_m"
    )
