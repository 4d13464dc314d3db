"""Competitor features per store. Every other store row is a competitor, regardless of name or city.

Distances are haversine distances in metres. Stores without coordinates are dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import normalise_brand, double_literal, null_if_nan
from cornerlot.operators.blocks import BLOCK_COLUMN, SpatialBlocks
from cornerlot.operators.cleaning import (
    drop_missing_coordinates,
    keep_first,
    store_points,
)
from cornerlot.operators.nearest import PROBE_COLUMN, NearestSearch
from cornerlot.operators.partitioning import lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.session import run_concurrently
from cornerlot.storage import checkpoint

COMPETITOR_RADIUS_M = 500
COMPETITOR_COUNT = "competitor_count_500m"

# Sentinel for a missing rating where a number is required; real ratings are never negative.
_UNRATED = -1

# Each this many bytes of a brand name count as one extra row towards the broadcast limit.
_ROW_BYTES = 64


class StoreCounter:
    """Counts the stores in ``locations`` near query locations. ``radii`` maps each output column to its radius."""

    def __init__(
        self, locations: UniqueLocations, radii: Mapping[str, float] | None = None
    ):
        self.spots = locations
        self._radii = radii or {COMPETITOR_COUNT: COMPETITOR_RADIUS_M}
        targets = locations.on(GLOBE, "weight")
        radii_m = list(self._radii.values())
        self.search = RadiusSearch(
            targets, GLOBE, radii_m, {"weight": "sum"}, same=locations.by, by_block=True
        )

    def competitors(self) -> DataFrame:
        """Return competitor counts for a store at each indexed location, excluding the store itself."""
        return self.around(self.spots, less=1)

    def around(self, locations: UniqueLocations, less: int = 0) -> DataFrame:
        """Return store counts, minus ``less``, for the ``locations`` with at least one store in range."""
        count_exprs = [
            F.expr(
                f"sum(if(ring <= {double_literal(radius)}, near_weight, 0)) - {less} AS {name}"
            )
            for name, radius in self._radii.items()
        ]
        return (
            self.search.neighbours(locations.on(GLOBE), locations.keys)
            .groupBy(*locations.keys)
            .agg(*count_exprs)
        )


def count_competitors(
    stores: DataFrame, radii: Mapping[str, float] | None = None
) -> DataFrame:
    """Add the number of other stores within each radius, by default ``competitor_count_500m``."""
    radii = radii or {COMPETITOR_COUNT: COMPETITOR_RADIUS_M}
    blocks = SpatialBlocks(drop_missing_coordinates(stores), radii)
    sparse_counts = blocks.counts().withColumns(
        {name: F.expr(f"{name} - 1") for name in radii}
    )
    if blocks.crowds is None:
        return sparse_counts
    locations = UniqueLocations(blocks.crowds, by=[BLOCK_COLUMN])
    dense_counts = locations.attach(
        blocks.crowds, StoreCounter(locations, radii).competitors()
    )
    return sparse_counts.unionByName(blocks.without_rims(dense_counts))


def count_competitors_as_of(
    locations: UniqueLocations, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """Count competitors listed as of each store location's ``since`` timestamp, which must be part of its key."""
    search = RadiusSearch(
        locations.on(GLOBE, "weight"),
        GLOBE,
        [radius_m],
        {"weight": "sum"},
        compared="since",
    )
    listed_neighbours = search.neighbours(locations.on(GLOBE), locations.keys).filter(
        "at_most"
    )
    return listed_neighbours.groupBy(*locations.keys).agg(
        F.expr(f"sum(near_weight) - 1 AS {COMPETITOR_COUNT}")
    )


def competitor_strength(
    stores: DataFrame, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """Return each store's mean competitor rating and counts of rated, successful and higher-rated competitors."""
    store_ratings = drop_missing_coordinates(stores).selectExpr(
        "store_id",
        "latitude",
        "longitude",
        f"coalesce({null_if_nan('target_rating')}, {_UNRATED}) AS rating",
        "bigint(target_is_successful <=> 1) AS is_successful",
    )
    agg_exprs = {
        "rated": "count_if(rating >= 0)",
        "stars": "sum(greatest(rating, 0))",
        "successful": "sum(is_successful)",
    }
    locations = UniqueLocations(store_ratings, by=["rating"], **agg_exprs)
    search = RadiusSearch(
        locations.on(GLOBE, *agg_exprs),
        GLOBE,
        [radius_m],
        dict.fromkeys(agg_exprs, "sum"),
        compared="rating",
    )
    totals = (
        search.neighbours(locations.on(GLOBE), locations.keys)
        .groupBy(*locations.keys)
        .agg(
            *[F.expr(f"sum(near_{name}) AS {name}") for name in agg_exprs],
            F.expr("sum(if(at_most, 0, near_rated)) AS better"),
        )
    )
    # The totals include the store itself, so subtract its own contribution.
    rated_count_expr = "rated - int(rating >= 0)"
    return locations.attach(store_ratings, totals).selectExpr(
        "store_id",
        f"{rated_count_expr} AS rated_competitors",
        f"try_divide(stars - greatest(rating, 0), {rated_count_expr}) AS mean_competitor_rating",
        "successful - is_successful AS successful_competitors",
        "if(rating >= 0, better, NULL) AS better_rated",
    )


def nearest_competitors(stores: DataFrame, k: int = 5) -> DataFrame:
    """Return each store's ``k`` nearest competitors, ranked by distance and then by ID."""
    stores = store_points(stores)
    locations, search = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: _build_store_search(stores, k + 1),
    )
    competitors_expr = f"slice(filter(closest, other -> other.id != store_id), 1, {k})"
    return (
        locations.attach(stores, _find_nearest_stores(search, locations))
        .selectExpr("store_id", f"posexplode({competitors_expr}) AS (place, other)")
        .selectExpr(
            "store_id",
            "place + 1 AS rank_no",
            "other.id AS competitor_id",
            "other.distance AS distance_m",
        )
    )


def nearest_same_brand(
    stores: DataFrame, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """For each chain outlet, find the nearest other outlet of the same brand and count those within ``radius_m``."""
    branded_stores = (
        drop_missing_coordinates(stores)
        .selectExpr(
            "store_id",
            "latitude",
            "longitude",
            f"{normalise_brand('store_name')} AS brand",
        )
        .filter("brand IS NOT NULL")
    )
    brand_counts = branded_stores.groupBy("brand").agg(
        F.expr("min(store_id) AS chain_id"), F.expr("count(*) AS outlets")
    )
    broadcast_size_expr = f"sum(1 + octet_length(brand) div {_ROW_BYTES})"
    chains = checkpoint(
        brand_counts.filter("outlets > 1").drop("outlets"), room=broadcast_size_expr
    )
    chain_stores = lookup_join(
        branded_stores,
        chains.frame,
        ["brand"],
        "inner",
        lookup_rows=chains.measured["room"] or 0,
    )
    outlets = checkpoint(chain_stores).frame
    locations = UniqueLocations(outlets, by=["chain_id"])
    features = run_concurrently(
        stores.sparkSession,
        lambda: _find_nearest_stores(
            _build_store_search(outlets, 2, same="chain_id"), locations
        ),
        lambda: StoreCounter(locations, {"sisters_500m": radius_m})
        .competitors()
        .filter("sisters_500m > 0"),
    )
    nearest_expr = "filter(closest, other -> other.id != store_id)[0]"
    # Fill in zero counts here to avoid shuffling them. The count is NULL for infinite coordinates.
    count_expr = "if(abs(latitude + longitude) < double('inf'), coalesce(sisters_500m, 0), NULL) AS sisters_500m"
    return locations.attach(outlets, *features).selectExpr(
        "store_id",
        "brand",
        f"{nearest_expr}.id AS sister_id",
        f"{nearest_expr}.distance AS distance_m",
        count_expr,
    )


def filter_near_new_stores(
    stores: DataFrame, new_stores: DataFrame, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """Filter ``stores`` to the grid cells around ``new_stores``, a superset of the stores within ``radius_m``.

    Each strip of 64 adjacent cells is packed into one bitmask row, so far more cells fit in a broadcast.
    """
    # A non-nullable join key avoids a null check in the join, which would recompute each cell.
    strip_expr = "coalesce(shiftright(cell, 6), 0) AS _strip"
    bit_index_expr = "int(cell & 63)"
    nearby_cells = GLOBE.around(GLOBE.place(new_stores), radius_m)
    cell_masks = checkpoint(
        nearby_cells.groupBy(F.expr(strip_expr)).agg(
            F.expr(f"bit_or(shiftleft(1L, {bit_index_expr})) AS _cells")
        )
    )
    indexed_stores = GLOBE.in_cell(GLOBE.place(stores), radius_m).selectExpr(
        "*", strip_expr
    )
    candidates = lookup_join(
        indexed_stores,
        cell_masks.frame,
        ["_strip"],
        "inner",
        lookup_rows=cell_masks.rows,
    )
    return candidates.filter(f"bit_get(_cells, {bit_index_expr}) = 1").select(
        *stores.columns
    )


def update_counts_for_openings(
    existing_stores: DataFrame,
    new_stores: DataFrame,
    radius_m: float = COMPETITOR_RADIUS_M,
) -> DataFrame:
    """Return competitor counts for ``new_stores`` and incremented counts for the affected ``existing_stores``.

    Both inputs have ``store_id`` and coordinates. ``existing_stores`` also has the current counts and only
    needs to contain stores near the new ones. Existing stores are never compared with each other.
    """
    tagged_dfs = existing_stores.selectExpr(
        "*", "true AS _known"
    ), new_stores.selectExpr("*", "false AS _known")
    all_stores = checkpoint(
        drop_missing_coordinates(
            tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
        )
    ).frame
    blocks = SpatialBlocks(all_stores, {"_met": radius_m})
    affected = blocks.counts(is_known="_known")
    if blocks.crowds is not None:
        affected = affected.unionByName(
            blocks.without_rims(_count_in_dense_blocks(blocks.crowds, radius_m))
        )
    count_expr = F.expr(f"if(_known, {COMPETITOR_COUNT} + _met, _met - 1)")
    return affected.withColumn(COMPETITOR_COUNT, count_expr).drop("_known", "_met")


def update_counts_for_closures(
    open_stores: DataFrame,
    closed_stores: DataFrame,
    radius_m: float = COMPETITOR_RADIUS_M,
) -> DataFrame:
    """Return the ``open_stores`` within ``radius_m`` of any ``closed_stores``, with their counts decremented."""
    open_stores = checkpoint(open_stores).frame
    locations, closed_locations = run_concurrently(
        open_stores.sparkSession,
        lambda: UniqueLocations(open_stores),
        lambda: UniqueLocations(closed_stores),
    )
    affected = locations.attach(
        open_stores,
        StoreCounter(closed_locations, {"_closed": radius_m}).around(locations),
    ).filter("_closed > 0")
    return affected.withColumn(
        COMPETITOR_COUNT, F.expr(f"{COMPETITOR_COUNT} - _closed")
    ).drop("_closed")


def _count_in_dense_blocks(stores: DataFrame, radius_m: float) -> DataFrame:
    """Return the stores in dense blocks that have a new store within ``radius_m``.

    ``_met`` counts the new stores in range of an existing store, or all stores in range of a new one.
    """
    locations, new_locations = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores, by=[BLOCK_COLUMN]),
        lambda: UniqueLocations(stores.filter("NOT _known"), by=[BLOCK_COLUMN]),
    )
    counts = run_concurrently(
        stores.sparkSession,
        lambda: StoreCounter(new_locations, {"_arrived": radius_m}).around(locations),
        lambda: StoreCounter(locations, {"_all": radius_m}).around(new_locations),
    )
    affected = locations.attach(stores, *counts).filter("_arrived > 0")
    return affected.selectExpr(
        "* EXCEPT (_arrived, _all)", "if(_known, _arrived, _all) AS _met"
    )


def _build_store_search(
    stores: DataFrame, k: int, same: str | None = None
) -> NearestSearch:
    """Build a k-nearest-neighbour search over ``stores``.

    Ties are broken by lowest ID, so only the ``k`` lowest IDs per location can appear in a result.
    """
    key_cols = [*COORDINATES, *filter(None, [same])]
    candidates = checkpoint(
        keep_first(stores.select("store_id", *key_cols), key_cols, ["store_id"], k)
    )
    return NearestSearch(
        candidates.map(GLOBE.place), GLOBE, k, tie_break="store_id", same=same
    )


def _find_nearest_stores(
    search: NearestSearch, locations: UniqueLocations
) -> DataFrame:
    """Collect each location's nearest stores, including co-located ones, into the sorted array ``closest``."""
    partition_by = ", ".join([PROBE_COLUMN, *locations.keys])
    closest_expr = f"sort_array(collect_list(struct(distance, near_store_id AS id)) OVER (PARTITION BY {partition_by})) AS closest"
    ranked_neighbours = search.search(locations.on(GLOBE), locations.keys)
    return (
        ranked_neighbours.selectExpr("*", closest_expr)
        .filter("rank_no = 1")
        .select(*locations.keys, "closest")
    )
